-- Every distinct reading, steadied over its scale's history, as a request judged by the current rules.
-- include: _settings_cte
-- include: _stabilized_cte
req_dec19 AS (SELECT company_id, branch_id, scale_id, weight AS w, reading_id, ts, weight FROM stab),
-- include: _display_ctx_cte
-- include: _judge_dec19_cte
