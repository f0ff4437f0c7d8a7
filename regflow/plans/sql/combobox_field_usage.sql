-- Every combobox field with its stored values and their display texts, unused fields included.
WITH choices AS (
  SELECT lower(rtrim(list_id, ' ')) AS l, lower(rtrim(code, ' ')) AS c, tenant_id AS t,
         max({'text': choice_text, 'code': code}) AS best
  FROM choice_value GROUP BY 1, 2, 3
),
f AS (SELECT field_id, trim(label, ' ') AS label, type_code, list_id FROM asset_field WHERE lower(trim(kind, ' ')) = 'combobox')
SELECT f.field_id, f.label, f.type_code, v.value_id, trim(ch.best.text, ' ') AS choice_text
FROM f
LEFT JOIN field_value v ON v.field_id = f.field_id
LEFT JOIN asset a ON a.asset_id = v.asset_id
LEFT JOIN choices ch ON ch.l = lower(rtrim(f.list_id, ' ')) AND ch.c = lower(rtrim(v.value_text, ' ')) AND ch.t = a.tenant_id
