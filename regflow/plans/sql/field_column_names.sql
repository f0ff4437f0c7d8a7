-- Per field: right-trimmed label, underscore, field id; and a _tekst twin for comboboxes.
SELECT field_id, type_code,
       rtrim(label, ' ') || '_' || CAST(field_id AS VARCHAR) AS column_name,
       CASE WHEN lower(trim(kind, ' ')) = 'combobox'
            THEN rtrim(label, ' ') || '_' || CAST(field_id AS VARCHAR) || '_tekst' END AS text_column
FROM asset_field
