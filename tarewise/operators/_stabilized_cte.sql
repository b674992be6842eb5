-- Per-scale deadband over every scale's history, one reading after the other (recursive).
seq AS (
  SELECT reading_id, company_id, branch_id, scale_id, ts, weight,
         row_number() OVER (PARTITION BY company_id, branch_id, scale_id ORDER BY ts, reading_id) AS n
  FROM (SELECT DISTINCT reading_id, company_id, branch_id, scale_id, ts, weight FROM readings)
),
start AS (SELECT band, CASE WHEN anchor > 0 THEN anchor ELSE 0 END AS a0 FROM cfg),
steps(reading_id, company_id, branch_id, scale_id, ts, n, raw_weight, weight, anchor_changed, anchor) AS (
  SELECT s.reading_id, s.company_id, s.branch_id, s.scale_id, s.ts, s.n, s.weight,
         CASE WHEN s.weight BETWEEN c.a0 - c.band AND c.a0 + c.band THEN c.a0 ELSE s.weight END,
         NOT coalesce(s.weight BETWEEN c.a0 - c.band AND c.a0 + c.band, false),
         CASE WHEN coalesce(s.weight BETWEEN c.a0 - c.band AND c.a0 + c.band, false) THEN c.a0
              WHEN s.weight > 0 THEN s.weight ELSE 0 END
  FROM seq s, start c WHERE s.n = 1
  UNION ALL
  SELECT s.reading_id, s.company_id, s.branch_id, s.scale_id, s.ts, s.n, s.weight,
         CASE WHEN s.weight BETWEEN p.anchor - c.band AND p.anchor + c.band THEN p.anchor ELSE s.weight END,
         NOT coalesce(s.weight BETWEEN p.anchor - c.band AND p.anchor + c.band, false),
         CASE WHEN coalesce(s.weight BETWEEN p.anchor - c.band AND p.anchor + c.band, false) THEN p.anchor
              WHEN s.weight > 0 THEN s.weight ELSE 0 END
  FROM steps p
  JOIN seq s ON s.company_id = p.company_id AND s.branch_id = p.branch_id AND s.scale_id = p.scale_id
            AND s.n = p.n + 1
  CROSS JOIN start c
),
stab AS (
  SELECT reading_id, company_id, branch_id, scale_id, ts, raw_weight, weight, anchor_changed FROM steps
),
