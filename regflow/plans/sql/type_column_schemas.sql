-- Each type's wide-table columns: one per tag, plus a _tekst twin per combobox tag.
SELECT DISTINCT type_code, column_name, is_text FROM (
  SELECT trim(type_code, ' ') AS type_code, trim(tag_name, ' ') AS column_name, false AS is_text FROM asset_field
  UNION ALL
  SELECT trim(type_code, ' '), trim(tag_name, ' ') || '_tekst', true FROM asset_field
  WHERE lower(trim(kind, ' ')) = 'combobox'
)
