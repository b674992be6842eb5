WITH a AS (SELECT * FROM assignments WHERE weigh_status = 2),
out AS (
  SELECT a.assignment_id, a.company_id, a.branch_id,
    CASE
      WHEN coalesce(a.deleted, true) THEN 'deleted'
      WHEN NOT EXISTS (SELECT 1 FROM cards c WHERE c.company_id = a.company_id AND c.branch_id = a.branch_id
                       AND c.card_id = a.card_id) THEN 'no_card'
      WHEN NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = a.job_id AND j.job_status IN (1, 2, 3)) THEN 'job_not_open'
      WHEN NOT EXISTS (SELECT 1 FROM jobs j JOIN products p ON p.product_id = j.product_id
                       WHERE j.job_id = a.job_id AND j.job_status IN (1, 2, 3)) THEN 'no_product'
      WHEN NOT EXISTS (SELECT 1 FROM jobs j JOIN qualities q ON q.quality_id = j.quality_id
                       WHERE j.job_id = a.job_id AND j.job_status IN (1, 2, 3)) THEN 'no_quality'
      WHEN NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.company_id = a.company_id AND v.branch_id = a.branch_id
                       AND v.vehicle_id = a.vehicle_id AND v.deleted = false) THEN 'no_vehicle'
    END AS reason
  FROM a
)
SELECT * FROM out
