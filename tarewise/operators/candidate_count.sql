WITH
-- include: _candidates_cte
per_branch AS (
  SELECT company_id, branch_id, count(*) AS candidates, count(DISTINCT assignment_id) AS assignments
  FROM cand_open GROUP BY company_id, branch_id
)
SELECT b.company_id, b.branch_id, coalesce(p.candidates, 0) AS candidates, coalesce(p.assignments, 0) AS assignments,
       CASE WHEN coalesce(p.candidates, 0) = 0 THEN 'idle' WHEN p.candidates = 1 THEN 'single' ELSE 'ambiguous' END
         AS state
FROM branches b LEFT JOIN per_branch p ON p.company_id = b.company_id AND p.branch_id = b.branch_id
