WITH
-- include: _current_requests_cte
-- include: _judge_dec19_cte
out AS (SELECT company_id, branch_id, scale_id, outcome, weighing_id, auth_code, auth_label, capture_code, capture_label, direction_code, direction_label, job_id, vehicle_id, card_code, pile, truck_plate, trailer_plate, product, quality, tare_weight, gross_weight, net_weight, instructed_weight, reweighed, remaining, lotization, lot_size, advance, lot_to_close, tare_min, gross_min, batch_size, batch_tolerance, batch_accumulated, batch_remaining, tare_flag FROM displ_dec19)
SELECT * FROM out
