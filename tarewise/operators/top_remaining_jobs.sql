WITH ranked AS (
  SELECT job_id, ordered_weight - done_weight AS remaining, ordered_weight AS instructed_weight,
         done_weight AS reweighed
  FROM jobs WHERE job_status IN (1, 2) AND ordered_weight - done_weight IS NOT NULL
)
SELECT row_number() OVER (ORDER BY remaining DESC, job_id) AS rank, job_id, remaining, instructed_weight, reweighed
FROM ranked ORDER BY remaining DESC, job_id LIMIT 20
