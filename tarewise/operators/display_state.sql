WITH
-- include: _settings_cte
out AS (SELECT st_auth AS auth_code, st_capture AS capture_code, st_direction AS direction_code FROM st)
SELECT * FROM out
