WITH d AS (SELECT DISTINCT reading_id, company_id, branch_id, scale_id, ts FROM readings),
seen AS (
  SELECT *, max(ts) OVER (PARTITION BY company_id, branch_id, scale_id ORDER BY reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ts
  FROM d
)
SELECT reading_id, company_id, branch_id, scale_id, ts, seen_ts, epoch_us(seen_ts) - epoch_us(ts) AS lateness_us
FROM seen WHERE ts < seen_ts
