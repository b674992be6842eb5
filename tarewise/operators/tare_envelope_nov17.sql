SELECT vehicle_id, company_id, truck_tare + trailer_tare - tare_tolerance AS tare_min,
       truck_tare + trailer_tare + tare_tolerance AS gross_min
FROM vehicles
