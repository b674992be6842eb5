WITH used AS (
  SELECT DISTINCT company_id, job_id FROM (SELECT company_id, job_id FROM assignments UNION ALL SELECT company_id, job_id FROM weighings)
),
own_jobs AS (SELECT u.company_id, j.job_id, j.product_id, j.quality_id FROM used u JOIN jobs j ON j.job_id = u.job_id),
counts AS (
  SELECT company_id, 'companies' AS table_name, count(*) AS n FROM companies GROUP BY ALL
  UNION ALL SELECT company_id, 'branches', count(*) FROM branches GROUP BY ALL
  UNION ALL SELECT company_id, 'users', count(*) FROM users GROUP BY ALL
  UNION ALL SELECT company_id, 'settings', count(*) FROM settings GROUP BY ALL
  UNION ALL SELECT company_id, 'vehicles', count(*) FROM vehicles GROUP BY ALL
  UNION ALL SELECT company_id, 'cards', count(*) FROM cards GROUP BY ALL
  UNION ALL SELECT company_id, 'assignments', count(*) FROM assignments GROUP BY ALL
  UNION ALL SELECT company_id, 'weighings', count(*) FROM weighings GROUP BY ALL
  UNION ALL SELECT company_id, 'readings', count(DISTINCT reading_id) FROM readings GROUP BY ALL
  UNION ALL SELECT company_id, 'jobs', count(*) FROM own_jobs GROUP BY ALL
  UNION ALL SELECT company_id, 'products', count(DISTINCT p.product_id) FROM own_jobs o JOIN products p ON p.product_id = o.product_id GROUP BY ALL
  UNION ALL SELECT company_id, 'qualities', count(DISTINCT q.quality_id) FROM own_jobs o JOIN qualities q ON q.quality_id = o.quality_id GROUP BY ALL
)
SELECT c.company_id, t.table_name, CAST(coalesce(n.n, 0) AS BIGINT) AS exported_rows
FROM companies c CROSS JOIN (SELECT DISTINCT table_name FROM counts) t
LEFT JOIN counts n ON n.company_id = c.company_id AND n.table_name = t.table_name
