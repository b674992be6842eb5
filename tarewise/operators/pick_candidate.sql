WITH
-- include: _candidates_cte
out AS (
  SELECT company_id, branch_id, assignment_id, weighing_id, open_tare, job_id, vehicle_id, card_status, job_status,
         tare_flag, tare_min, gross_min FROM picked
)
SELECT * FROM out
