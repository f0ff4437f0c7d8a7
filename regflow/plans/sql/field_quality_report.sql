-- Each field with the assets of its type, those filled in, their values, and the values that don't fit.
WITH choices AS (
  SELECT lower(rtrim(list_id, ' ')) AS l, lower(rtrim(code, ' ')) AS c, tenant_id AS t, max(choice_text) AS choice_text
  FROM choice_value GROUP BY 1, 2, 3
),
filled AS (
  SELECT f.field_id, a.asset_id, lower(trim(f.kind, ' ')) AS kind, trim(v.value_text, ' ') AS v, ch.choice_text
  FROM field_value v
  JOIN asset a ON a.asset_id = v.asset_id
  JOIN asset_field f ON f.field_id = v.field_id AND lower(rtrim(f.type_code, ' ')) = lower(rtrim(a.type_code, ' '))
  LEFT JOIN choices ch ON ch.l = lower(rtrim(f.list_id, ' ')) AND ch.c = lower(rtrim(v.value_text, ' ')) AND ch.t = a.tenant_id
  WHERE trim(v.value_text, ' ') <> ''
),
used AS (
  SELECT field_id, count(DISTINCT asset_id) AS filled_assets, count(*) AS filled_values,
         count(*) FILTER (WHERE NOT CASE kind
           WHEN 'date' THEN (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)
                         OR (regexp_full_match(v, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND try_strptime(v, '%d.%m.%Y') IS NOT NULL)
           WHEN 'number' THEN regexp_full_match(v, '-?[0-9]+([.,][0-9]+)?')
           WHEN 'combobox' THEN choice_text IS NOT NULL
           ELSE true END) AS invalid_values
  FROM filled GROUP BY 1
),
sizes AS (SELECT lower(rtrim(type_code, ' ')) AS k, count(*) AS assets FROM asset GROUP BY 1)
SELECT f.field_id, trim(f.type_code, ' ') AS type_code, trim(f.label, ' ') AS label, coalesce(s.assets, 0) AS assets,
       coalesce(u.filled_assets, 0) AS filled_assets, coalesce(u.filled_values, 0) AS filled_values,
       coalesce(u.invalid_values, 0) AS invalid_values
FROM asset_field f
LEFT JOIN sizes s ON s.k = lower(rtrim(f.type_code, ' '))
LEFT JOIN used u ON u.field_id = f.field_id
