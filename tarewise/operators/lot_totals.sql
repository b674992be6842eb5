WITH
-- include: _history_cte
out AS (SELECT company_id, job_id, lot, reported_lot, lot_weight, tickets FROM lots)
SELECT * FROM out
