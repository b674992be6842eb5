WITH
-- include: _current_requests_cte
-- include: _judge_nov19_cte
out AS (
  SELECT company_id, branch_id, scale_id, outcome, weighing_id, auth_code, capture_code, direction_code, job_id,
         vehicle_id, tare_weight, gross_weight, net_weight, advance, lot_to_close, tare_min, gross_min, tare_flag
  FROM disp_nov19
)
SELECT * FROM out
