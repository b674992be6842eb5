WITH
-- include: _history_cte
out AS (SELECT company_id, job_id, vehicle_id, latest_weighing_id, prev_tare, has_history FROM prev)
SELECT * FROM out
