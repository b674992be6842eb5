WITH RECURSIVE
-- include: _settings_cte
-- include: _stabilized_cte
out AS (SELECT * FROM stab)
SELECT * FROM out
