-- Every scale's current reading as a request: steadied for the current rules, raw for the earlier ones.
-- include: _settings_cte
-- include: _snapshot_cte
-- include: _steady_cte
req_dec19 AS (
  SELECT company_id, branch_id, scale_id, weight AS w, CAST(NULL AS BIGINT) AS reading_id,
         CAST(NULL AS TIMESTAMP) AS ts, weight
  FROM steady
),
req_raw AS (SELECT company_id, branch_id, scale_id, weight AS w FROM snap),
-- include: _display_ctx_cte
