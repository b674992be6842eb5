WITH
-- include: _register_cte
m AS (SELECT * FROM reg WHERE company_id = 1 AND job_id = 1 AND status = 1)
SELECT company_id, branch_id, assignment_id, job_id, vehicle_id, truck_plate, trailer_plate, card_id, card_code,
       card_status, status_label, created_company, created_user, created_date, updated_company, updated_user,
       updated_date, (SELECT count(*) FROM m) AS total_elements
FROM m ORDER BY assignment_id LIMIT 10
