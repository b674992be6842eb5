WITH
-- include: _current_requests_cte
-- include: _judge_dec19_cte
act AS (SELECT * FROM displ_dec19 WHERE outcome = 'active'),
last_active AS (
  SELECT CAST(capture_code AS VARCHAR) AS v FROM act ORDER BY company_id DESC, branch_id DESC, scale_id DESC LIMIT 1
)
SELECT company_id, group_id, item_id,
       CASE WHEN group_id = 54 AND item_id = 2 AND (SELECT count(*) FROM act) > 0
            THEN (SELECT v FROM last_active) ELSE value END AS value,
       label
FROM settings
