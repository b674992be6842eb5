WITH
-- include: _current_requests_cte
-- include: _judge_dec19_cte
out AS (SELECT company_id, branch_id, scale_id, outcome, auth_code FROM disp_dec19)
SELECT * FROM out
