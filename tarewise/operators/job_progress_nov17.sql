SELECT job_id, CAST(1500000 AS BIGINT) AS instructed_weight, ordered_weight AS reweighed,
       ordered_weight - done_weight AS remaining, max_weighing AS lotization, max_weighing AS lot_size,
       lot_to AS lot_to_close, CAST(1500 AS BIGINT) AS batch_remaining, batch_limit AS batch_accumulated
FROM jobs
