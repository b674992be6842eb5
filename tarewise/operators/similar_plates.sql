WITH kept AS (
  SELECT company_id, vehicle_id, truck_plate, upper(trim(truck_plate)) AS plate
  FROM vehicles WHERE deleted = false AND trim(truck_plate) != ''
),
pairs AS (
  SELECT a.company_id, a.vehicle_id, b.vehicle_id AS other_vehicle_id, a.truck_plate, b.truck_plate AS other_plate, a.plate AS p, b.plate AS q
  FROM kept a JOIN kept b ON a.company_id = b.company_id AND a.vehicle_id < b.vehicle_id AND abs(length(a.plate) - length(b.plate)) <= 1
),
-- The texts agree up to a character and again after it, in one of them or in both.
starts AS (
  SELECT *, (SELECT coalesce(max(i), 0) FROM range(1, least(length(p), length(q)) + 1) t(i) WHERE left(p, i) = left(q, i)) AS same FROM pairs
)
SELECT company_id, vehicle_id, other_vehicle_id, truck_plate, other_plate, CAST(CASE WHEN p = q THEN 0 ELSE 1 END AS BIGINT) AS distance
FROM starts
WHERE p = q OR substring(p, same + 2) = substring(q, same + 2) OR substring(p, same + 2) = substring(q, same + 1)
   OR substring(p, same + 1) = substring(q, same + 2)
