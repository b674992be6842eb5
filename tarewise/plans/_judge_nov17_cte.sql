-- First revision over req_raw: the tare flag alone picks tare or gross; missing envelope terms void the bounds.
jn17 AS (
  SELECT r.*, x.* EXCLUDE (company_id, branch_id), st.*, m.value AS floor_min
  FROM req_raw r LEFT JOIN ctx17 x ON x.company_id = r.company_id AND x.branch_id = r.branch_id
  CROSS JOIN st CROSS JOIN min_tare_one m
),
jn17b AS (
  SELECT *,
    CASE WHEN assignment_id IS NULL THEN 'idle' WHEN card_status = 1 AND job_status < 3 THEN 'active' ELSE 'denied' END
      AS outcome,
    CASE WHEN open_tare IS NULL OR open_tare = 0 THEN w ELSE open_tare END AS prov_tare,
    CASE WHEN open_tare IS NULL OR open_tare = 0 THEN 0 ELSE w END AS prov_gross
  FROM jn17
),
jn17c AS (
  SELECT *,
    CASE WHEN tare_flag THEN (CASE WHEN prov_tare < coalesce(tare_min, floor_min) THEN 5 ELSE 2 END)
         ELSE (CASE WHEN w > coalesce(gross_min, prov_tare) THEN 3 ELSE 4 END) END AS code_a,
    CASE WHEN prov_gross = 0 THEN 3 ELSE 2 END AS dir_a
  FROM jn17b
),
disp_nov17 AS (
  SELECT company_id, branch_id, scale_id, outcome,
    CASE WHEN outcome = 'active' THEN coalesce(weighing_id, 0) END AS weighing_id,
    CASE WHEN outcome = 'denied' THEN (CASE WHEN job_status = 3 THEN 5 ELSE 4 END) ELSE st_auth END AS auth_code,
    CASE WHEN outcome = 'active' THEN code_a ELSE st_capture END AS capture_code,
    CASE WHEN outcome = 'active' THEN dir_a ELSE st_direction END AS direction_code,
    CASE WHEN outcome = 'active' THEN job_id ELSE 0 END AS job_id,
    CASE WHEN outcome = 'active' THEN vehicle_id ELSE 0 END AS vehicle_id,
    CASE WHEN outcome <> 'active' THEN 0 WHEN tare_flag THEN coalesce(prov_tare, 0) ELSE prev_tare END AS tare_weight,
    CASE WHEN outcome <> 'active' THEN 0 WHEN tare_flag THEN 0 ELSE w END AS gross_weight,
    CASE WHEN outcome <> 'active' THEN 0 WHEN tare_flag THEN 0 ELSE w - prev_tare END AS net_weight,
    CASE WHEN outcome = 'active' THEN instructed_weight ELSE 0 END AS instructed_weight,
    CASE WHEN outcome = 'active' THEN reweighed ELSE 0 END AS reweighed,
    CASE WHEN outcome <> 'active' THEN 0
         ELSE done_weight + (CASE WHEN prev_tare = 0 THEN 0 ELSE w - prev_tare END) END AS advance,
    CASE WHEN outcome = 'active' THEN lot_to_close ELSE 0 END AS lot_to_close,
    CASE WHEN outcome = 'active' THEN batch_accumulated ELSE 0 END AS batch_accumulated,
    CASE WHEN outcome = 'active' THEN batch_remaining ELSE 0 END AS batch_remaining,
    CASE WHEN outcome = 'active' THEN coalesce(tare_min, 0) ELSE 0 END AS tare_min,
    CASE WHEN outcome = 'active' THEN coalesce(gross_min, 0) ELSE 0 END AS gross_min,
    CASE WHEN outcome = 'active' THEN tare_flag ELSE true END AS tare_flag
  FROM jn17c
),
