WITH RECURSIVE
-- include: _settings_cte
-- include: _stabilized_cte
out AS (
  SELECT company_id, branch_id, scale_id, CAST(ts AS DATE) AS day, count(*) AS readings,
         count(*) FILTER (WHERE anchor_changed) AS changes, count(*) FILTER (WHERE raw_weight IS NULL) AS null_weights
  FROM stab GROUP BY company_id, branch_id, scale_id, CAST(ts AS DATE)
)
SELECT * FROM out
