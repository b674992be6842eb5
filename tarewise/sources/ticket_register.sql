SELECT w.weighing_id, w.company_id, w.job_id, w.vehicle_id, j.pile, p.product, q.quality, v.truck_plate, v.trailer_plate,
       w.lot, w.tare_weight, w.gross_weight, w.net_weight,
       CASE WHEN c.company_id IS NULL THEN 'no_company' WHEN j.job_id IS NULL THEN 'no_job' WHEN p.product_id IS NULL THEN 'no_product'
            WHEN q.quality_id IS NULL THEN 'no_quality' WHEN v.vehicle_id IS NULL THEN 'no_vehicle'
            WHEN coalesce(least(w.tare_weight, w.gross_weight), 0) <= 0 OR w.tare_weight IS NULL OR w.gross_weight IS NULL THEN 'no_weight'
            WHEN w.net_weight IS DISTINCT FROM w.gross_weight - w.tare_weight THEN 'net_mismatch' END AS reason
FROM weighings w
LEFT JOIN companies c ON c.company_id = w.company_id LEFT JOIN jobs j ON j.job_id = w.job_id
LEFT JOIN products p ON p.product_id = j.product_id LEFT JOIN qualities q ON q.quality_id = j.quality_id
LEFT JOIN vehicles v ON v.vehicle_id = w.vehicle_id
WHERE w.deleted = false AND w.weighing_status >= 2
