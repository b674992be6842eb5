SELECT weighing_id, company_id, job_id, tare_weight, gross_weight, net_weight, gross_weight - tare_weight AS expected_net
FROM weighings
WHERE deleted = false AND weighing_status >= 2 AND net_weight IS DISTINCT FROM gross_weight - tare_weight
