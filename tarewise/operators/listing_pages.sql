WITH
-- include: _register_cte
m AS (SELECT * FROM reg WHERE company_id = 1 AND job_id = 1 AND status = 1)
SELECT 1 + (row_number() OVER (ORDER BY assignment_id) - 1) // 10 AS page, assignment_id, card_code, status_label,
       created_date, (SELECT count(*) FROM m) AS total_elements
FROM m
