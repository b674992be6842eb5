-- Second revision over req_raw (company_id, branch_id, scale_id, w): raw weight, one minimum-tare setting,
-- a tare equal to the upper bound rejected.
jn19 AS (
  SELECT r.*, x.* EXCLUDE (company_id, branch_id), st.*, m.value AS floor_min
  FROM req_raw r LEFT JOIN ctx x ON x.company_id = r.company_id AND x.branch_id = r.branch_id
  CROSS JOIN st CROSS JOIN min_tare_one m
),
jn19b AS (
  SELECT *,
    CASE WHEN assignment_id IS NULL THEN 'idle' WHEN card_status = 1 AND job_status < 3 THEN 'active' ELSE 'denied' END
      AS outcome,
    CASE WHEN open_tare IS NULL OR open_tare = 0 THEN w ELSE open_tare END AS prov_tare,
    CASE WHEN open_tare IS NULL OR open_tare = 0 THEN 0 ELSE w END AS prov_gross,
    CASE WHEN tare_min > floor_min THEN tare_min ELSE floor_min END AS floor_,
    CASE WHEN prev_tare > 0 THEN NOT tare_flag ELSE has_history END AS gross_mode
  FROM jn19
),
jn19c AS (
  SELECT *,
    CASE WHEN gross_mode THEN (CASE WHEN w > gross_min THEN 3 ELSE 4 END)
         ELSE (CASE WHEN prov_tare <= floor_ OR prov_tare >= gross_min THEN 5 ELSE 2 END) END AS code_a,
    CASE WHEN prov_gross = 0 THEN 3 ELSE 2 END AS dir_a,
    CASE WHEN prev_tare > 0 THEN prev_tare ELSE prov_tare END AS used_tare
  FROM jn19b
),
disp_nov19 AS (
  SELECT company_id, branch_id, scale_id, outcome,
    CASE WHEN outcome = 'active' THEN coalesce(weighing_id, 0) END AS weighing_id,
    CASE WHEN outcome = 'denied' THEN (CASE WHEN job_status = 3 THEN 5 ELSE 4 END) ELSE st_auth END AS auth_code,
    CASE WHEN outcome = 'active' THEN code_a ELSE st_capture END AS capture_code,
    CASE WHEN outcome = 'active' THEN dir_a ELSE st_direction END AS direction_code,
    CASE WHEN outcome = 'active' THEN job_id ELSE 0 END AS job_id,
    CASE WHEN outcome = 'active' THEN vehicle_id ELSE 0 END AS vehicle_id,
    CASE WHEN outcome <> 'active' THEN 0 WHEN code_a IN (3, 4) THEN used_tare ELSE coalesce(prov_tare, 0) END
      AS tare_weight,
    CASE WHEN outcome <> 'active' THEN 0 WHEN code_a IN (3, 4) THEN w ELSE 0 END AS gross_weight,
    CASE WHEN outcome <> 'active' THEN 0 WHEN code_a IN (3, 4) THEN w - used_tare ELSE 0 END AS net_weight,
    CASE WHEN outcome = 'active' THEN advance ELSE 0 END AS advance,
    CASE WHEN outcome = 'active' THEN lot_to_close ELSE 0 END AS lot_to_close,
    CASE WHEN outcome = 'active' THEN coalesce(tare_min, 0) ELSE 0 END AS tare_min,
    CASE WHEN outcome = 'active' THEN coalesce(gross_min, 0) ELSE 0 END AS gross_min,
    CASE WHEN outcome = 'active' THEN tare_flag ELSE true END AS tare_flag
  FROM jn19c
),
