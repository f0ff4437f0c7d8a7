-- Every use of a main-tenant choice code by a field of that tenant offering its list.
SELECT c.list_id, c.code, c.choice_text, f.field_id, f.type_code, f.label, v.value_id, v.asset_id, v.value_text
FROM choice_value c
JOIN asset_field f ON f.tenant_id = c.tenant_id AND lower(rtrim(f.list_id, ' ')) = lower(rtrim(c.list_id, ' '))
JOIN field_value v ON v.field_id = f.field_id AND lower(rtrim(v.value_text, ' ')) = lower(rtrim(c.code, ' '))
WHERE c.tenant_id = 30
