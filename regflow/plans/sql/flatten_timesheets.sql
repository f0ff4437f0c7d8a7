-- One row per entry of every timesheet page: period, fetch time, id, date, nested ids (0 when
-- missing, null, not an object or without id) and hours.
WITH e AS (
  SELECT doc_id, source_name, json_extract_string(body, '$.fetchedAt') AS fetched,
         unnest(json_extract(body, '$.values[*]')) AS v
  FROM landing
  WHERE channel = 'timesheet_api' AND json_valid(body)
)
SELECT doc_id,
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
