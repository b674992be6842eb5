WITH changed AS (
  SELECT assignment_id, company_id, branch_id, coalesce(updated_at, created_at) AS changed_at,
         CASE WHEN updated_at IS NULL THEN created_user_id ELSE updated_user_id END AS changed_by
  FROM assignments
),
read AS (
  SELECT company_id, branch_id, ts, max((reading_id, scale_id, weight)) AS r FROM readings GROUP BY ALL
)
SELECT c.assignment_id, c.company_id, c.branch_id, c.changed_at, c.changed_by,
       r.r[1] AS reading_id, r.r[2] AS scale_id, r.ts AS read_at, r.r[3] AS weight
FROM changed c ASOF LEFT JOIN read r
  ON c.company_id = r.company_id AND c.branch_id = r.branch_id AND c.changed_at >= r.ts
