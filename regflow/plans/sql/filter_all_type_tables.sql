-- Rows of every per-type wide table whose building name contains "skole" (case ignored),
-- filtered after the pivot.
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
),
rows AS (
  SELECT *, trim(tag_name, ' ') AS tag, trim(value_text, ' ') AS v, trim(choice_text, ' ') AS t
  FROM decoded
  WHERE tag_name IS NOT NULL
),
per_tag AS (
  SELECT lower(rtrim(building_name, ' ')) AS k_building_name, lower(rtrim(building_ref, ' ')) AS k_building_ref, lower(rtrim(estate_name, ' ')) AS k_estate_name, lower(rtrim(estate_internal_no, ' ')) AS k_estate_internal_no, lower(rtrim(type_code, ' ')) AS k_type_code, lower(rtrim(type_text, ' ')) AS k_type_text, tag, max(trim(building_name, ' ')) AS building_name, max(trim(building_ref, ' ')) AS building_ref, max(trim(estate_name, ' ')) AS estate_name, max(trim(estate_internal_no, ' ')) AS estate_internal_no, max(trim(type_code, ' ')) AS type_code, max(trim(type_text, ' ')) AS type_text,
         max({'v': v, 't': t}) FILTER (WHERE v IS NOT NULL) AS best
  FROM rows GROUP BY ALL
),
groups AS (SELECT k_building_name, k_building_ref, k_estate_name, k_estate_internal_no, k_type_code, k_type_text, max(building_name) AS building_name, max(building_ref) AS building_ref, max(estate_name) AS estate_name, max(estate_internal_no) AS estate_internal_no, max(type_code) AS type_code, max(type_text) AS type_text FROM per_tag GROUP BY k_building_name, k_building_ref, k_estate_name, k_estate_internal_no, k_type_code, k_type_text),
type_tags AS (
  SELECT lower(rtrim(type_code, ' ')) AS tk, trim(tag_name, ' ') AS tag, bool_or(lower(trim(kind, ' ')) = 'combobox') AS combo
  FROM asset_field WHERE tag_name IS NOT NULL GROUP BY 1, 2
),
entries AS (
  SELECT g.*, tt.tag, tt.combo, p.best
  FROM groups g JOIN type_tags tt ON tt.tk IS NOT DISTINCT FROM g.k_type_code
  LEFT JOIN per_tag p ON p.k_building_name IS NOT DISTINCT FROM g.k_building_name AND p.k_building_ref IS NOT DISTINCT FROM g.k_building_ref AND p.k_estate_name IS NOT DISTINCT FROM g.k_estate_name AND p.k_estate_internal_no IS NOT DISTINCT FROM g.k_estate_internal_no AND p.k_type_code IS NOT DISTINCT FROM g.k_type_code AND p.k_type_text IS NOT DISTINCT FROM g.k_type_text AND p.tag = tt.tag
),
wide AS (
SELECT coalesce(max(building_name), '') AS building_name, coalesce(max(building_ref), '') AS building_ref, coalesce(max(estate_name), '') AS estate_name, coalesce(max(estate_internal_no), '') AS estate_internal_no, coalesce(max(type_code), '') AS type_code, coalesce(max(type_text), '') AS type_text,
       map_from_entries(list_concat(
         list({'k': tag, 'v': coalesce(best.v, '')}),
         coalesce(list({'k': tag || '_tekst', 'v': coalesce(best.t, '')}) FILTER (WHERE combo), [])
       )) AS fields
FROM entries
GROUP BY k_building_name, k_building_ref, k_estate_name, k_estate_internal_no, k_type_code, k_type_text
)
SELECT 'inst_' || lower(trim(type_code, ' ')) AS table_name, building_name, building_ref, estate_name, estate_internal_no,
       type_code, type_text, fields
FROM wide
WHERE lower(rtrim(building_name, ' ')) LIKE '%skole%'
