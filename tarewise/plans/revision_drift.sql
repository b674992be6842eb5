WITH
-- include: _current_requests_cte
-- include: _judge_dec19_cte
-- include: _judge_nov19_cte
-- include: _judge_nov17_cte
out AS (
  SELECT a.company_id, a.branch_id, a.scale_id, a.outcome, a.capture_code AS capture_dec19,
         b.capture_code AS capture_nov19, c.capture_code AS capture_nov17,
         NOT (a.capture_code IS NOT DISTINCT FROM b.capture_code AND b.capture_code IS NOT DISTINCT FROM c.capture_code)
           AS differs
  FROM disp_dec19 a
  JOIN disp_nov19 b ON b.company_id = a.company_id AND b.branch_id = a.branch_id AND b.scale_id = a.scale_id
  JOIN disp_nov17 c ON c.company_id = a.company_id AND c.branch_id = a.branch_id AND c.scale_id = a.scale_id
)
SELECT * FROM out
