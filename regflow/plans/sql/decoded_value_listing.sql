-- Every value with the display text when one matched, else the raw value, right-trimmed.
WITH types AS (
  SELECT lower(rtrim(type_code, ' ')) AS type_key, tenant_id,
         max(rtrim(type_code, ' ')) AS type_code, max(rtrim(type_text, ' ')) AS type_text
  FROM asset_type GROUP BY 1, 2
),
eav AS (
  SELECT v.value_id, a.asset_id, b.building_id, a.estate_id, a.tenant_id,
         rtrim(b.building_name, ' ') AS building_name, rtrim(b.ref_no, ' ') AS building_ref,
         rtrim(e.estate_name, ' ') AS estate_name, rtrim(e.internal_no, ' ') AS estate_internal_no,
         t.type_code, t.type_text, f.field_id, rtrim(f.label, ' ') AS label,
         rtrim(f.tag_name, ' ') AS tag_name, trim(f.kind, ' ') AS kind, rtrim(f.list_id, ' ') AS list_id,
         v.value_text
  FROM field_value v
  JOIN asset a ON a.asset_id = v.asset_id
  JOIN building b ON b.building_id = a.building_id AND b.estate_id = a.estate_id
  JOIN estate e ON e.estate_id = a.estate_id
  JOIN types t ON t.type_key = lower(rtrim(a.type_code, ' ')) AND t.tenant_id = a.tenant_id
  JOIN asset_field f ON f.field_id = v.field_id AND lower(rtrim(f.type_code, ' ')) = t.type_key
),
choices AS (
  SELECT lower(rtrim(list_id, ' ')) AS l, lower(rtrim(code, ' ')) AS c, tenant_id AS t,
         max({'text': choice_text, 'code': code}) AS best
  FROM choice_value GROUP BY 1, 2, 3
),
decoded AS (
  SELECT eav.*, ch.best.text AS choice_text, ch.best.code AS choice_code
  FROM eav LEFT JOIN choices ch
    ON ch.l = lower(rtrim(eav.list_id, ' ')) AND ch.c = lower(rtrim(eav.value_text, ' ')) AND ch.t = eav.tenant_id
)
SELECT value_id, building_name, estate_name, type_code, building_ref, estate_internal_no, type_text, label,
       rtrim(coalesce(choice_text, value_text), ' ') AS decoded, choice_code, choice_text
FROM decoded
