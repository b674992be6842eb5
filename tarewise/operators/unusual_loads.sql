WITH closed AS (
  SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS tickets, row_number() OVER (PARTITION BY vehicle_id ORDER BY net_weight) AS place
  FROM weighings WHERE deleted = false AND weighing_status >= 2 AND vehicle_id IS NOT NULL AND net_weight IS NOT NULL
),
usual AS (SELECT vehicle_id, net_weight AS typical_net FROM closed WHERE place = (tickets + 1) // 2),
far AS (
  SELECT c.*, u.typical_net, c.net_weight - u.typical_net AS deviation,
         row_number() OVER (PARTITION BY c.vehicle_id ORDER BY abs(c.net_weight - u.typical_net)) AS far_place
  FROM closed c JOIN usual u ON u.vehicle_id = c.vehicle_id
),
spreads AS (SELECT vehicle_id, abs(deviation) AS spread FROM far WHERE far_place = (tickets + 1) // 2)
SELECT f.weighing_id, f.company_id, f.job_id, f.vehicle_id, f.net_weight, f.tickets, f.typical_net, s.spread, f.deviation
FROM far f JOIN spreads s ON s.vehicle_id = f.vehicle_id
WHERE f.tickets >= 10 AND abs(f.deviation) > 5 * s.spread
