SELECT job_id, vehicle_id, count(*) AS open_tickets, min(weighing_id) AS first_id, max(weighing_id) AS last_id
FROM weighings WHERE deleted = false AND weighing_status < 2
GROUP BY job_id, vehicle_id HAVING count(*) >= 2
