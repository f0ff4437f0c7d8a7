-- Distinct wide-table columns over all types, with the types carrying each.
WITH cols AS (
  SELECT trim(type_code, ' ') AS type_code, trim(tag_name, ' ') AS column_name FROM asset_field
  UNION ALL
  SELECT trim(type_code, ' '), trim(tag_name, ' ') || '_tekst' FROM asset_field WHERE lower(trim(kind, ' ')) = 'combobox'
)
SELECT column_name, list_sort(list(DISTINCT type_code) FILTER (WHERE type_code IS NOT NULL)) AS types
FROM cols GROUP BY column_name
