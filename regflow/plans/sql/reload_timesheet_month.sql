-- Net hours table after applying every fetch: each month holds the loadable entries of its latest
-- fetch (hours present, readable date inside the month), one row per id from the page landed last.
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
latest AS (SELECT month, max(fetched_at) AS mf FROM fm GROUP BY month),
good AS (
  SELECT fm.* FROM fm JOIN latest l ON fm.month = l.month AND fm.fetched_at = l.mf
  WHERE fm.ext_id IS NOT NULL AND fm.hours IS NOT NULL AND fm.pdate IS NOT NULL
    AND fm.pdate >= fm.month AND fm.pdate <= last_day(fm.month)
)
SELECT month, ext_id, pdate, project_id, employee_id, activity_id, hours
FROM good
QUALIFY row_number() OVER (PARTITION BY ext_id ORDER BY landed_at DESC, doc_id DESC) = 1
