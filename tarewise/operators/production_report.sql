WITH t AS (
  SELECT w.company_id, j.product_id, j.quality_id, w.vehicle_id, w.net_weight
  FROM weighings w LEFT JOIN jobs j ON j.job_id = w.job_id
  WHERE w.deleted = false AND w.weighing_status >= 2
),
s AS (
  SELECT 3 - CAST(bit_count(grouping_id(company_id, product_id, quality_id)) AS BIGINT) AS level, company_id, product_id, quality_id,
         count(*) AS tickets, count(DISTINCT vehicle_id) AS vehicles, CAST(coalesce(sum(net_weight), 0) AS BIGINT) AS net_weight
  FROM t GROUP BY ROLLUP (company_id, product_id, quality_id) HAVING count(*) > 0
)
SELECT s.level, s.company_id, s.product_id, s.quality_id, p.product, q.quality, s.tickets, s.vehicles, s.net_weight
FROM s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN qualities q ON q.quality_id = s.quality_id
