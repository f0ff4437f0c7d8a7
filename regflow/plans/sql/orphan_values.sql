-- Values the register join drops, with the first reason that applies.
WITH types AS (SELECT DISTINCT lower(rtrim(type_code, ' ')) AS type_key, tenant_id FROM asset_type),
classified AS (
SELECT v.value_id,
       CASE WHEN a.asset_id IS NULL THEN 'no_asset'
            WHEN b.building_id IS NULL THEN 'no_building'
            WHEN NOT coalesce(b.estate_id = a.estate_id, false) THEN 'estate_mismatch'
            WHEN e.estate_id IS NULL THEN 'no_estate'
            WHEN t.type_key IS NULL THEN 'no_type'
            WHEN f.field_id IS NULL THEN 'no_field'
            WHEN lower(rtrim(f.type_code, ' ')) IS DISTINCT FROM lower(rtrim(a.type_code, ' ')) THEN 'field_type_mismatch'
       END AS reason
FROM field_value v
LEFT JOIN asset a ON a.asset_id = v.asset_id
LEFT JOIN building b ON b.building_id = a.building_id
LEFT JOIN estate e ON e.estate_id = a.estate_id
LEFT JOIN types t ON t.type_key = lower(rtrim(a.type_code, ' ')) AND t.tenant_id = a.tenant_id
LEFT JOIN asset_field f ON f.field_id = v.field_id
)
SELECT value_id, reason FROM classified WHERE reason IS NOT NULL
