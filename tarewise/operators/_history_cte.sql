-- Latest ticket per (company, job, vehicle) and net weight per lot, over undeleted tickets.
latest_ticket AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT company_id, job_id, vehicle_id, weighing_id, tare_weight, gross_weight,
           row_number() OVER (PARTITION BY company_id, job_id, vehicle_id ORDER BY weighing_id DESC) AS rn
    FROM weighings WHERE deleted = false) WHERE rn = 1
),
prev AS (
  SELECT company_id, job_id, vehicle_id, weighing_id AS latest_weighing_id,
         coalesce(CASE WHEN gross_weight > 0 THEN tare_weight ELSE 0 END, 0) AS prev_tare,
         coalesce(company_id > 0, false) AS has_history
  FROM latest_ticket
),
prev17 AS (
  SELECT company_id, job_id, vehicle_id, coalesce(tare_weight, 0) AS prev_tare FROM latest_ticket
),
lots AS (
  SELECT company_id, job_id, lot, coalesce(lot, 1) AS reported_lot,
         coalesce(sum(net_weight), 0) AS lot_weight, count(*) AS tickets
  FROM weighings WHERE deleted = false GROUP BY company_id, job_id, lot
),
curlot AS (
  SELECT company_id, job_id, coalesce(lot, 1) AS lot_to_close, lot_weight AS advance FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, job_id ORDER BY lot DESC NULLS LAST) AS rn FROM lots)
  WHERE rn = 1
),
