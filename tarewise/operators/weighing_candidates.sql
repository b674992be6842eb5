WITH
-- include: _candidates_cte
out AS (
  SELECT assignment_id, company_id, branch_id, job_id, vehicle_id, card_code, card_status, job_status, pile,
         truck_plate, trailer_plate, product, quality, tare_flag, tare_min, gross_min FROM cand
)
SELECT * FROM out
