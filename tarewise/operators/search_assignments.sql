WITH rows AS (
  SELECT a.assignment_id, a.company_id, v.truck_plate, v.trailer_plate, c.card_code, c.card_description
  FROM assignments a
  JOIN vehicles v ON v.company_id = a.company_id AND v.vehicle_id = a.vehicle_id
  JOIN cards c ON c.company_id = a.company_id AND c.branch_id = a.branch_id AND c.card_id = a.card_id
              AND c.deleted = false
  WHERE a.deleted = false
),
tagged AS (
  SELECT assignment_id, company_id, truck_plate, trailer_plate, card_code,
    CASE WHEN regexp_matches(truck_plate, 'A[BC]-1.', 'is') THEN 'truck'
         WHEN regexp_matches(trailer_plate, 'A[BC]-1.', 'is') THEN 'trailer'
         WHEN regexp_matches(card_code, 'A[BC]-1.', 'is') THEN 'card_code'
         WHEN regexp_matches(card_description, 'A[BC]-1.', 'is') THEN 'card_description'
    END AS matched_on
  FROM rows
)
SELECT * FROM tagged WHERE matched_on IS NOT NULL
