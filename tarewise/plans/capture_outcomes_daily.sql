WITH RECURSIVE
-- include: _replay_requests_cte
out AS (
  SELECT company_id, branch_id, scale_id, CAST(ts AS DATE) AS day, outcome, capture_code, count(*) AS readings
  FROM displ_dec19 GROUP BY company_id, branch_id, scale_id, CAST(ts AS DATE), outcome, capture_code
)
SELECT * FROM out
