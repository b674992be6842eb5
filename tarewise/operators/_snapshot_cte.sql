-- Distinct readings and the latest reading of every scale.
dr AS (SELECT DISTINCT reading_id, ts, company_id, branch_id, scale_id, weight, read_flag FROM readings),
snap AS (
  SELECT company_id, branch_id, scale_id, reading_id, ts, weight, read_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, branch_id, scale_id ORDER BY ts DESC, reading_id DESC) AS rn
    FROM dr) WHERE rn = 1
),
