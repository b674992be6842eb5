-- Current rules over req_dec19 (company_id, branch_id, scale_id, w, reading_id, ts, weight).
jd AS (
  SELECT r.*, x.* EXCLUDE (company_id, branch_id), st.*, cfg.min_tare AS floor_min
  FROM req_dec19 r LEFT JOIN ctx x ON x.company_id = r.company_id AND x.branch_id = r.branch_id
  CROSS JOIN st CROSS JOIN cfg
),
jd2 AS (
  SELECT *,
    CASE WHEN assignment_id IS NULL THEN 'idle' WHEN card_status = 1 AND job_status < 3 THEN 'active' ELSE 'denied' END
      AS outcome,
    CASE WHEN open_tare IS NULL OR open_tare = 0 THEN w ELSE open_tare END AS prov_tare,
    CASE WHEN open_tare IS NULL OR open_tare = 0 THEN 0 ELSE w END AS prov_gross,
    CASE WHEN tare_min > floor_min THEN tare_min ELSE floor_min END AS floor_,
    CASE WHEN prev_tare > 0 THEN NOT tare_flag ELSE has_history END AS gross_mode
  FROM jd
),
jd3 AS (
  SELECT *,
    CASE WHEN gross_mode THEN (CASE WHEN w > gross_min THEN 3 ELSE 4 END)
         ELSE (CASE WHEN prov_tare <= floor_ OR prov_tare > gross_min THEN 5 ELSE 2 END) END AS code_a,
    CASE WHEN prov_gross = 0 THEN 3 ELSE 2 END AS dir_a,
    CASE WHEN prev_tare > 0 THEN prev_tare ELSE prov_tare END AS used_tare
  FROM jd2
),
disp_dec19 AS (
  SELECT company_id, branch_id, scale_id, reading_id, ts, weight, outcome,
    CASE WHEN outcome = 'active' THEN coalesce(weighing_id, 0) END AS weighing_id,
    CASE WHEN outcome = 'denied' THEN (CASE WHEN job_status = 3 THEN 5 ELSE 4 END) ELSE st_auth END AS auth_code,
    CASE WHEN outcome = 'active' THEN code_a ELSE st_capture END AS capture_code,
    CASE WHEN outcome = 'active' THEN dir_a ELSE st_direction END AS direction_code,
    CASE WHEN outcome = 'active' THEN job_id ELSE 0 END AS job_id,
    CASE WHEN outcome = 'active' THEN vehicle_id ELSE 0 END AS vehicle_id,
    CASE WHEN outcome = 'active' THEN card_code ELSE '-' END AS card_code,
    CASE WHEN outcome = 'active' THEN pile ELSE '-' END AS pile,
    CASE WHEN outcome = 'active' THEN truck_plate ELSE '-' END AS truck_plate,
    CASE WHEN outcome = 'active' THEN trailer_plate ELSE '-' END AS trailer_plate,
    CASE WHEN outcome = 'active' THEN product ELSE '-' END AS product,
    CASE WHEN outcome = 'active' THEN quality ELSE '-' END AS quality,
    CASE WHEN outcome <> 'active' THEN 0 WHEN code_a IN (3, 4) THEN used_tare ELSE coalesce(prov_tare, 0) END
      AS tare_weight,
    CASE WHEN outcome <> 'active' THEN 0 WHEN code_a IN (3, 4) THEN w ELSE 0 END AS gross_weight,
    CASE WHEN outcome <> 'active' THEN 0 WHEN code_a IN (3, 4) THEN w - used_tare ELSE 0 END AS net_weight,
    CASE WHEN outcome = 'active' THEN instructed_weight ELSE 0 END AS instructed_weight,
    CASE WHEN outcome = 'active' THEN reweighed ELSE 0 END AS reweighed,
    CASE WHEN outcome = 'active' THEN remaining ELSE 0 END AS remaining,
    CASE WHEN outcome = 'active' THEN lotization ELSE 0 END AS lotization,
    CASE WHEN outcome = 'active' THEN lot_size ELSE 0 END AS lot_size,
    CASE WHEN outcome = 'active' THEN advance ELSE 0 END AS advance,
    CASE WHEN outcome = 'active' THEN lot_to_close ELSE 0 END AS lot_to_close,
    CASE WHEN outcome = 'active' THEN coalesce(tare_min, 0) ELSE 0 END AS tare_min,
    CASE WHEN outcome = 'active' THEN coalesce(gross_min, 0) ELSE 0 END AS gross_min,
    CASE WHEN outcome = 'active' THEN batch_size ELSE 0 END AS batch_size,
    CASE WHEN outcome = 'active' THEN batch_tolerance ELSE 0 END AS batch_tolerance,
    CASE WHEN outcome = 'active' THEN batch_accumulated ELSE 0 END AS batch_accumulated,
    CASE WHEN outcome = 'active' THEN batch_size - batch_accumulated ELSE 0 END AS batch_remaining,
    CASE WHEN outcome = 'active' THEN tare_flag ELSE true END AS tare_flag
  FROM jd3
),
displ_dec19 AS (
  SELECT d.*,
    CASE WHEN la.duplicated THEN error('ambiguous auth label') ELSE la.label END AS auth_label,
    CASE WHEN lc.duplicated THEN error('ambiguous capture label') ELSE lc.label END AS capture_label,
    CASE WHEN ld.duplicated THEN error('ambiguous direction label') ELSE ld.label END AS direction_label
  FROM disp_dec19 d
  LEFT JOIN lab la ON la.kind = 'auth' AND la.code = d.auth_code
  LEFT JOIN lab lc ON lc.kind = 'capture' AND lc.code = d.capture_code
  LEFT JOIN lab ld ON ld.kind = 'direction' AND ld.code = d.direction_code
),
