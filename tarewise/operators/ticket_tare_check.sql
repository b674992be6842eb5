WITH
-- include: _settings_cte
judged AS (
  SELECT w.weighing_id, w.company_id, w.job_id, w.vehicle_id, w.tare_weight, w.gross_weight,
         coalesce(v.truck_tare, 0) + coalesce(v.trailer_tare, 0) - coalesce(v.tare_tolerance, 0) AS tare_min,
         coalesce(v.truck_tare, 0) + coalesce(v.trailer_tare, 0) + coalesce(v.tare_tolerance, 0) AS gross_min,
         c.min_tare
  FROM weighings w
  JOIN vehicles v ON v.company_id = w.company_id AND v.vehicle_id = w.vehicle_id
  CROSS JOIN cfg c
  WHERE w.deleted = false AND w.weighing_status >= 2
),
checked AS (
  SELECT *,
    NOT coalesce(tare_weight <= (CASE WHEN tare_min > min_tare THEN tare_min ELSE min_tare END)
                 OR tare_weight > gross_min, false) AS tare_ok,
    coalesce(gross_weight > gross_min, false) AS gross_ok
  FROM judged
)
SELECT weighing_id, company_id, job_id, vehicle_id, tare_weight, gross_weight, tare_min, gross_min, tare_ok, gross_ok
FROM checked WHERE NOT tare_ok OR NOT gross_ok
