WITH RECURSIVE
-- include: _settings_cte
-- include: _stabilized_cte
-- include: _stays_cte
out AS (SELECT * FROM stays)
SELECT * FROM out
