WITH RECURSIVE
-- include: _settings_cte
-- include: _stabilized_cte
-- include: _stays_cte
changes AS (
  SELECT company_id, branch_id, arrived_at AS since, 1 AS change FROM stays WHERE left_at IS NULL OR left_at > arrived_at
  UNION ALL
  SELECT company_id, branch_id, left_at, -1 FROM stays WHERE left_at > arrived_at
),
moments AS (SELECT company_id, branch_id, since, sum(change) AS change FROM changes GROUP BY ALL HAVING sum(change) != 0)
SELECT company_id, branch_id, since, lead(since) OVER w AS until, CAST(sum(change) OVER w AS BIGINT) AS occupied
FROM moments WINDOW w AS (PARTITION BY company_id, branch_id ORDER BY since)
