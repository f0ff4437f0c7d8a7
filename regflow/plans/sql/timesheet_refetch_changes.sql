-- For months fetched two or more times: entries added, removed or changed between the previous
-- and the latest fetch (null equals null; entries without a numeric id are left out).
WITH e AS (
  SELECT doc_id, landed_at, source_name, json_extract_string(body, '$.fetchedAt') AS fetched,
         unnest(json_extract(body, '$.values[*]')) AS v
  FROM landing
  WHERE channel = 'timesheet_api' AND json_valid(body)
)
, flat AS (
SELECT doc_id, landed_at,
       TRY_CAST(regexp_extract(source_name, 'dateFrom=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS period_from,
       TRY_CAST(regexp_extract(source_name, 'dateTo=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS period_to,
       TRY_CAST(fetched AS TIMESTAMP) AS fetched_at,
       TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) AS ext_id,
       TRY_CAST(json_extract_string(v, '$.date') AS DATE) AS pdate,
       coalesce(TRY_CAST(json_extract_string(v, '$.project.id') AS BIGINT), 0) AS project_id,
       coalesce(TRY_CAST(json_extract_string(v, '$.employee.id') AS BIGINT), 0) AS employee_id,
       coalesce(TRY_CAST(json_extract_string(v, '$.activity.id') AS BIGINT), 0) AS activity_id,
       TRY_CAST(json_extract_string(v, '$.hours') AS DOUBLE) AS hours
FROM e
),
fm AS (SELECT *, CAST(date_trunc('month', period_from) AS DATE) AS month FROM flat),
fetches AS (
  SELECT month, fetched_at, row_number() OVER (PARTITION BY month ORDER BY fetched_at DESC) AS r
  FROM (SELECT DISTINCT month, fetched_at FROM fm)
),
ranked AS (SELECT * FROM fetches WHERE r <= 2),
entries AS (
  SELECT fm.*, ranked.r,
         row_number() OVER (PARTITION BY fm.month, ranked.r, fm.ext_id ORDER BY fm.landed_at DESC, fm.doc_id DESC) AS p
  FROM fm JOIN ranked ON fm.month = ranked.month AND fm.fetched_at = ranked.fetched_at
  WHERE fm.ext_id IS NOT NULL
  QUALIFY p = 1
),
new AS (SELECT month, ext_id, {'d': pdate, 'p': project_id, 'e': employee_id, 'a': activity_id, 'h': hours} AS v FROM entries WHERE r = 1
        AND month IN (SELECT month FROM ranked WHERE r = 2)),
old AS (SELECT month, ext_id, {'d': pdate, 'p': project_id, 'e': employee_id, 'a': activity_id, 'h': hours} AS v FROM entries WHERE r = 2)
SELECT coalesce(n.month, o.month) AS month, coalesce(n.ext_id, o.ext_id) AS ext_id,
       CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new n FULL OUTER JOIN old o ON n.month = o.month AND n.ext_id = o.ext_id
WHERE o.v IS NULL OR n.v IS NULL OR n.v IS DISTINCT FROM o.v
