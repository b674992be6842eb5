WITH
-- include: _current_requests_cte
-- include: _judge_dec19_cte
out AS (
  SELECT company_id, branch_id, count(*) AS scales,
         count(*) FILTER (WHERE outcome = 'active') AS active,
         count(*) FILTER (WHERE outcome = 'denied' AND auth_code = 4) AS denied_card,
         count(*) FILTER (WHERE outcome = 'denied' AND auth_code = 5) AS denied_closed,
         count(*) FILTER (WHERE outcome = 'idle') AS idle
  FROM displ_dec19 GROUP BY company_id, branch_id
)
SELECT * FROM out
