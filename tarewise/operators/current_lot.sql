WITH
-- include: _history_cte
out AS (SELECT company_id, job_id, lot_to_close, advance FROM curlot)
SELECT * FROM out
