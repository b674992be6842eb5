WITH
-- include: _current_requests_cte
-- include: _judge_dec19_cte
out AS (
  SELECT company_id, branch_id, scale_id, capture_code, direction_code, tare_weight, gross_weight, net_weight
  FROM disp_dec19 WHERE outcome = 'active'
)
SELECT * FROM out
