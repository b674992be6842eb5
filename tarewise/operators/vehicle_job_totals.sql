SELECT company_id, job_id, vehicle_id, count(*) AS tickets,
       count(*) FILTER (WHERE weighing_status < 2) AS open_tickets,
       coalesce(sum(net_weight), 0) AS net_total, max(weighing_id) AS latest_weighing_id
FROM weighings WHERE deleted = false GROUP BY company_id, job_id, vehicle_id
