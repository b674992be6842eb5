WITH
-- include: _history_cte
due AS (
  SELECT l.company_id, l.job_id, l.lot_to_close, l.advance, j.max_weighing AS lot_size
  FROM curlot l JOIN jobs j ON j.job_id = l.job_id AND j.job_status IN (1, 2)
  WHERE j.max_weighing > 0 AND l.advance >= j.max_weighing
)
SELECT company_id, job_id, lot_to_close, advance, lot_size, advance - lot_size AS excess FROM due
