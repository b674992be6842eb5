WITH
-- include: _history_cte
out AS (SELECT company_id, job_id, vehicle_id, prev_tare FROM prev17)
SELECT * FROM out
