WITH
-- include: _candidates_cte
out AS (SELECT assignment_id, company_id, branch_id, weighing_id, open_tare FROM cand_open)
SELECT * FROM out
