SELECT reading_id, max(scale_id) AS scale_id, count(*) AS copies FROM readings GROUP BY reading_id HAVING count(*) > 1
