-- Every stored value that finds its asset, building (same estate), estate, asset type and field.
WITH t AS (
  SELECT lower(rtrim(type_code, ' ')) AS type_key, tenant_id,
         max(rtrim(type_code, ' ')) AS type_code, max(rtrim(type_text, ' ')) AS type_text
  FROM asset_type GROUP BY 1, 2
)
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
JOIN t ON t.type_key = lower(rtrim(a.type_code, ' ')) AND t.tenant_id = a.tenant_id
JOIN asset_field f ON f.field_id = v.field_id AND lower(rtrim(f.type_code, ' ')) = t.type_key
