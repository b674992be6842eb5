WITH
-- include: _settings_cte
out AS (SELECT value FROM min_tare_one)
SELECT * FROM out
