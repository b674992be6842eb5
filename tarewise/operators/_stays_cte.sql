flags AS (
  SELECT s.*, s.weight > c.min_tare AS loaded,
         row_number() OVER w - row_number() OVER (PARTITION BY company_id, branch_id, scale_id, s.weight > c.min_tare ORDER BY ts, reading_id) AS run,
         lead(ts) OVER w AS next_ts
  FROM stab s CROSS JOIN cfg c
  WHERE s.weight IS NOT NULL AND c.min_tare IS NOT NULL
  WINDOW w AS (PARTITION BY company_id, branch_id, scale_id ORDER BY ts, reading_id)
),
stays AS (
  SELECT company_id, branch_id, scale_id,
         arg_min(reading_id, (ts, reading_id)) AS first_reading_id, min(ts) AS arrived_at,
         arg_max({'at': next_ts}, (ts, reading_id)).at AS left_at, count(*) AS readings,
         max(weight) AS max_weight, arg_max(weight, (ts, reading_id)) AS last_weight
  FROM flags WHERE loaded GROUP BY company_id, branch_id, scale_id, run
),
