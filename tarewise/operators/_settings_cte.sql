-- Settings read as the screens read them: blank text is 0, other text an integer.
cfg_rows AS (
  SELECT item_id,
         CASE WHEN value IS NULL THEN NULL WHEN trim(value) = '' THEN 0 ELSE CAST(trim(value) AS BIGINT) END AS v
  FROM settings WHERE group_id = 1000 AND item_id IN (1, 3, 7)
),
cfg AS (
  SELECT max(CASE WHEN item_id = 1 THEN v ELSE 0 END) AS band,
         max(CASE WHEN item_id = 3 THEN v ELSE 0 END) AS min_tare,
         max(CASE WHEN item_id = 7 THEN v ELSE 0 END) AS anchor
  FROM cfg_rows
),
st_rows AS (
  SELECT item_id, company_id,
         CASE WHEN value IS NULL THEN NULL WHEN trim(value) = '' THEN 0 ELSE CAST(trim(value) AS BIGINT) END AS v
  FROM settings WHERE group_id = 54 AND item_id IN (1, 2, 3)
),
st_last AS (SELECT item_id, v FROM st_rows ORDER BY item_id DESC, company_id DESC LIMIT 1),
st AS (
  SELECT (SELECT v FROM st_rows WHERE item_id = 1 ORDER BY company_id DESC LIMIT 1) AS st_auth,
         CASE WHEN (SELECT count(*) FROM st_rows) = 0 THEN NULL
              WHEN (SELECT item_id FROM st_last) = 2 THEN (SELECT v FROM st_last)
              ELSE 1 END AS st_capture,
         CASE WHEN (SELECT item_id FROM st_last) = 3 THEN (SELECT v FROM st_last) END AS st_direction
),
min_tare_one AS (
  SELECT (SELECT CASE WHEN value IS NULL THEN NULL WHEN trim(value) = '' THEN 0 ELSE CAST(trim(value) AS BIGINT) END
          FROM settings WHERE group_id = 1000 AND item_id = 3 ORDER BY company_id DESC LIMIT 1) AS value
),
lab AS (
  SELECT CASE group_id WHEN 51 THEN 'auth' WHEN 52 THEN 'capture' ELSE 'direction' END AS kind,
         item_id AS code,
         CASE WHEN count(*) = 1 THEN max(label) END AS label,
         count(*) > 1 AS duplicated
  FROM settings WHERE group_id IN (51, 52, 53) GROUP BY group_id, item_id
),
