-- Each scale's current reading against the one stored anchor.
steady AS (
  SELECT s.company_id, s.branch_id, s.scale_id, s.weight AS raw_weight,
         CASE WHEN s.weight BETWEEN c.anchor - c.band AND c.anchor + c.band THEN c.anchor ELSE s.weight END AS weight,
         NOT coalesce(s.weight BETWEEN c.anchor - c.band AND c.anchor + c.band, false) AS anchor_changed
  FROM snap s CROSS JOIN cfg c
),
