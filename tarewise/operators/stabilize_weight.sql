WITH
-- include: _settings_cte
-- include: _snapshot_cte
-- include: _steady_cte
out AS (SELECT * FROM steady)
SELECT * FROM out
