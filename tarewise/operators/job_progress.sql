SELECT job_id, ordered_weight AS instructed_weight, done_weight AS reweighed, ordered_weight - done_weight AS remaining,
       max_weighing AS lotization, max_weighing AS lot_size, batch_size, batch_tolerance
FROM jobs
