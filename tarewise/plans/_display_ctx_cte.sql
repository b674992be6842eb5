-- The picked candidate of each branch with everything the screen shows about it.
-- include: _candidates_cte
-- include: _history_cte
ctx AS (
  SELECT p.company_id, p.branch_id, p.assignment_id, p.weighing_id, p.open_tare, p.job_id, p.vehicle_id, p.card_code,
         p.card_status, p.job_status, p.pile, p.truck_plate, p.trailer_plate, p.product, p.quality, p.tare_flag,
         p.tare_min, p.gross_min, p.done_weight,
         coalesce(h.prev_tare, 0) AS prev_tare, coalesce(h.has_history, false) AS has_history,
         coalesce(l.advance, 0) AS advance, coalesce(l.lot_to_close, 1) AS lot_to_close,
         j.ordered_weight AS instructed_weight, j.done_weight AS reweighed, j.ordered_weight - j.done_weight AS remaining,
         j.max_weighing AS lotization, j.max_weighing AS lot_size, j.batch_size, j.batch_tolerance,
         CASE WHEN j.batch_size = 0 THEN NULL ELSE p.done_weight % j.batch_size END AS batch_accumulated
  FROM picked p
  LEFT JOIN prev h ON h.company_id = p.company_id AND h.job_id = p.job_id AND h.vehicle_id = p.vehicle_id
  LEFT JOIN curlot l ON l.company_id = p.company_id AND l.job_id = p.job_id
  LEFT JOIN jobs j ON j.job_id = p.job_id
),
ctx17 AS (
  SELECT p.company_id, p.branch_id, p.assignment_id, p.weighing_id, p.open_tare, p.job_id, p.vehicle_id,
         p.card_status, p.job_status, p.tare_flag, p.done_weight,
         p.truck_tare + p.trailer_tare - p.tare_tolerance AS tare_min,
         p.truck_tare + p.trailer_tare + p.tare_tolerance AS gross_min,
         coalesce(h.prev_tare, 0) AS prev_tare,
         CAST(1500000 AS BIGINT) AS instructed_weight, j.ordered_weight AS reweighed, j.lot_to AS lot_to_close,
         CAST(1500 AS BIGINT) AS batch_remaining, j.batch_limit AS batch_accumulated
  FROM picked p
  LEFT JOIN prev17 h ON h.company_id = p.company_id AND h.job_id = p.job_id AND h.vehicle_id = p.vehicle_id
  LEFT JOIN jobs j ON j.job_id = p.job_id
),
