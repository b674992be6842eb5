WITH
-- include: _snapshot_cte
out AS (SELECT company_id, branch_id, scale_id, reading_id, ts, weight, read_flag FROM snap)
SELECT * FROM out
