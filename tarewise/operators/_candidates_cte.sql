-- Assignments on a scale with their dimensions, their open tickets, and the one picked per branch.
cand AS (
  SELECT a.assignment_id, a.company_id, a.branch_id, a.job_id, a.vehicle_id, c.card_code, c.card_status,
         j.job_status, j.pile, v.truck_plate, v.trailer_plate, p.product, q.quality,
         coalesce(a.tare_flag, true) AS tare_flag,
         coalesce(v.truck_tare, 0) + coalesce(v.trailer_tare, 0) - coalesce(v.tare_tolerance, 0) AS tare_min,
         coalesce(v.truck_tare, 0) + coalesce(v.trailer_tare, 0) + coalesce(v.tare_tolerance, 0) AS gross_min,
         v.truck_tare, v.trailer_tare, v.tare_tolerance, j.done_weight
  FROM assignments a
  JOIN cards c ON c.company_id = a.company_id AND c.branch_id = a.branch_id AND c.card_id = a.card_id
  JOIN jobs j ON j.job_id = a.job_id AND j.job_status IN (1, 2, 3)
  JOIN products p ON p.product_id = j.product_id
  JOIN qualities q ON q.quality_id = j.quality_id
  JOIN vehicles v ON v.company_id = a.company_id AND v.branch_id = a.branch_id AND v.vehicle_id = a.vehicle_id
                 AND v.deleted = false
  WHERE a.deleted = false AND a.weigh_status = 2
),
openw AS (
  SELECT weighing_id, job_id, vehicle_id, tare_weight AS open_tare
  FROM weighings WHERE deleted = false AND weighing_status < 2
),
cand_open AS (
  SELECT c.*, o.weighing_id, o.open_tare
  FROM cand c LEFT JOIN openw o ON o.job_id = c.job_id AND o.vehicle_id = c.vehicle_id
),
picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, branch_id
                                 ORDER BY assignment_id, weighing_id DESC NULLS LAST) AS rn
    FROM cand_open) WHERE rn = 1
),
