WITH
-- include: _settings_cte
-- include: _snapshot_cte
one AS (
  SELECT q.company_id, q.branch_id, q.scale_id, s.weight
  FROM (SELECT CAST(1 AS BIGINT) AS company_id, CAST(1 AS BIGINT) AS branch_id, CAST(3 AS BIGINT) AS scale_id) q
  LEFT JOIN snap s ON s.company_id = q.company_id AND s.branch_id = q.branch_id AND s.scale_id = q.scale_id
),
req_dec19 AS (
  SELECT o.company_id, o.branch_id, o.scale_id,
         CASE WHEN o.weight BETWEEN c.anchor - c.band AND c.anchor + c.band THEN c.anchor ELSE o.weight END AS w,
         CAST(NULL AS BIGINT) AS reading_id, CAST(NULL AS TIMESTAMP) AS ts, o.weight
  FROM one o CROSS JOIN cfg c
),
-- include: _display_ctx_cte
-- include: _judge_dec19_cte
out AS (
  SELECT company_id, branch_id, scale_id, outcome, weighing_id, auth_code, capture_code, direction_code, job_id,
         vehicle_id, tare_weight, gross_weight, net_weight, advance, lot_to_close, tare_flag
  FROM displ_dec19
)
SELECT * FROM out
