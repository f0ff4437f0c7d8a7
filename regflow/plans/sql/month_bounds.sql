-- First and last day of every month named by a timesheet page's dateFrom.
SELECT DISTINCT date_trunc('month', d) :: DATE AS month_start, last_day(d) AS month_end
FROM (
  SELECT CAST(regexp_extract(source_name, 'dateFrom=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM landing
  WHERE channel = 'timesheet_api' AND regexp_matches(source_name, 'dateFrom=\d{4}-\d{2}-\d{2}')
)
