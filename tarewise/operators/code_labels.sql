WITH
-- include: _settings_cte
out AS (SELECT kind, code, label, duplicated FROM lab)
SELECT * FROM out
