WITH
-- include: _settings_cte
out AS (SELECT band, min_tare, anchor FROM cfg)
SELECT * FROM out
