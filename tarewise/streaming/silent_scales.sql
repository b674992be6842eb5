WITH sent AS (
  SELECT company_id, branch_id, scale_id, ts,
         lead(ts) OVER (PARTITION BY company_id, branch_id, scale_id ORDER BY ts) AS next_ts, max(ts) OVER () AS latest
  FROM (SELECT DISTINCT company_id, branch_id, scale_id, ts FROM readings)
)
SELECT company_id, branch_id, scale_id, ts AS silent_since, next_ts AS resumed_at
FROM sent WHERE coalesce(next_ts, latest) > ts + INTERVAL 24 HOUR
