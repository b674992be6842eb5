WITH
-- include: _settings_cte
ranked AS (
  SELECT vehicle_id, tare_weight, row_number() OVER (PARTITION BY vehicle_id ORDER BY tare_weight) AS place,
         count(*) OVER (PARTITION BY vehicle_id) AS tickets
  FROM weighings WHERE deleted = false AND weighing_status >= 2 AND tare_weight > 0
),
measured AS (SELECT vehicle_id, tickets, tare_weight AS measured_tare FROM ranked WHERE place = (tickets + 1) // 2),
known AS (
  SELECT vehicle_id, company_id, coalesce(truck_tare, 0) + coalesce(trailer_tare, 0) AS registered_tare,
         coalesce(tare_tolerance, 0) AS tolerance
  FROM vehicles WHERE deleted = false
)
SELECT k.vehicle_id, k.company_id, m.tickets, k.registered_tare, m.measured_tare,
       m.measured_tare - k.registered_tare AS deviation,
       coalesce(m.measured_tare <= CASE WHEN k.registered_tare - k.tolerance > c.min_tare
                                        THEN k.registered_tare - k.tolerance ELSE c.min_tare END
                OR m.measured_tare > k.registered_tare + k.tolerance, false) AS renew
FROM known k JOIN measured m ON m.vehicle_id = k.vehicle_id CROSS JOIN cfg c
