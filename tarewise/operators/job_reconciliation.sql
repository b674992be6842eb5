WITH named AS (
  SELECT j.job_id, w.weighing_status, w.net_weight
  FROM weighings w LEFT JOIN jobs j ON j.job_id = w.job_id WHERE w.deleted = false
),
keys AS (
  SELECT job_id, job_status, ordered_weight, done_weight FROM jobs
  UNION ALL
  SELECT NULL, NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM named WHERE job_id IS NULL AND weighing_status IS NOT NULL)
),
sums AS (
  SELECT k.job_id, k.job_status, k.ordered_weight, k.done_weight,
         count(*) FILTER (WHERE n.weighing_status >= 2) AS tickets,
         count(*) FILTER (WHERE n.weighing_status < 2) AS open_tickets,
         count(*) FILTER (WHERE n.weighing_status >= 2 AND n.net_weight IS NULL) AS missing_net,
         CAST(coalesce(sum(n.net_weight) FILTER (WHERE n.weighing_status >= 2), 0) AS BIGINT) AS ticket_weight
  FROM keys k LEFT JOIN named n ON n.job_id IS NOT DISTINCT FROM k.job_id
  GROUP BY ALL
)
SELECT *, ticket_weight - done_weight AS difference, ordered_weight - ticket_weight AS remaining FROM sums
