WITH RECURSIVE
-- include: _settings_cte
kept AS (
  SELECT DISTINCT company_id, branch_id, scale_id, reading_id, CAST(ts AS DATE) AS day, weight
  FROM readings, cfg WHERE weight <= min_tare AND band IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, branch_id, scale_id, day ORDER BY weight) AS place,
         count(*) OVER (PARTITION BY company_id, branch_id, scale_id, day) AS readings
  FROM kept
),
days AS (
  SELECT company_id, branch_id, scale_id, day, readings, weight AS empty_weight,
         row_number() OVER (PARTITION BY company_id, branch_id, scale_id ORDER BY day) AS n
  FROM ranked WHERE place = (readings + 1) // 2
),
levels AS (
  SELECT company_id, branch_id, scale_id, CAST(NULL AS DATE) AS day, CAST(0 AS BIGINT) AS readings, CAST(0 AS BIGINT) AS previous_level,
         CAST(0 AS BIGINT) AS empty_weight, CAST(0 AS BIGINT) AS level, CAST(0 AS BIGINT) AS n
  FROM days WHERE days.n = 1
  UNION ALL
  SELECT d.company_id, d.branch_id, d.scale_id, d.day, d.readings, l.level, d.empty_weight,
         CASE WHEN abs(d.empty_weight - l.level) > c.band THEN d.empty_weight ELSE l.level END, d.n
  FROM levels l JOIN days d ON d.company_id = l.company_id AND d.branch_id = l.branch_id AND d.scale_id = l.scale_id AND d.n = l.n + 1
  CROSS JOIN cfg c
)
SELECT company_id, branch_id, scale_id, day, readings, previous_level, empty_weight FROM levels WHERE n > 0 AND level != previous_level
