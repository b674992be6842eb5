WITH
-- include: _settings_cte
-- include: _snapshot_cte
-- include: _steady_cte
changed AS (SELECT * FROM steady WHERE anchor_changed),
last_changed AS (
  SELECT CAST(raw_weight AS VARCHAR) AS v FROM changed ORDER BY company_id DESC, branch_id DESC, scale_id DESC LIMIT 1
)
SELECT company_id, group_id, item_id,
       CASE WHEN group_id = 1000 AND item_id = 7 AND (SELECT count(*) FROM changed) > 0
            THEN (SELECT v FROM last_changed) ELSE value END AS value,
       label
FROM settings
