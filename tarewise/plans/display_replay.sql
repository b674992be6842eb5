WITH RECURSIVE
-- include: _replay_requests_cte
out AS (
  SELECT reading_id, company_id, branch_id, scale_id, ts, weight, outcome, auth_code, capture_code, direction_code,
         weighing_id, job_id, vehicle_id, tare_weight, gross_weight, net_weight
  FROM displ_dec19
)
SELECT * FROM out
