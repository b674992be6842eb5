SELECT vehicle_id, company_id,
       coalesce(truck_tare, 0) + coalesce(trailer_tare, 0) - coalesce(tare_tolerance, 0) AS tare_min,
       coalesce(truck_tare, 0) + coalesce(trailer_tare, 0) + coalesce(tare_tolerance, 0) AS gross_min
FROM vehicles
