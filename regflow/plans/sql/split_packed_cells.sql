-- The packed cells of the fixed-list pivot split into code and text.
WITH packed AS (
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
  cells AS (
    SELECT *,
           lower(trim(rtrim(label, ' ') || CASE WHEN lower(trim(kind, ' ')) = 'combobox' THEN '_extracolumn' ELSE '' END, ' ')) AS nk,
           CASE WHEN lower(trim(kind, ' ')) = 'combobox'
                THEN rtrim(value_text, ' ') || '-@-@-' || rtrim(coalesce(choice_text, ''), ' ')
                ELSE rtrim(value_text, ' ') END AS cell
    FROM decoded
  )
  SELECT coalesce(max(trim(building_name, ' ')), '') AS building_name, coalesce(max(trim(building_ref, ' ')), '') AS building_ref,
         coalesce(max(trim(estate_name, ' ')), '') AS estate_name, coalesce(max(trim(estate_internal_no, ' ')), '') AS estate_internal_no,
         coalesce(max(trim(type_code, ' ')), '') AS type_code, coalesce(max(trim(type_text, ' ')), '') AS type_text,
         max(CASE WHEN nk = 'plassering' THEN cell END) AS "Plassering",
         max(CASE WHEN nk = 'status_extracolumn' THEN cell END) AS "Status_extracolumn",
         max(CASE WHEN nk = 'type slokkemiddel_extracolumn' THEN cell END) AS "Type slokkemiddel_extracolumn"
  FROM cells
  GROUP BY lower(rtrim(building_name, ' ')), lower(rtrim(building_ref, ' ')), lower(rtrim(estate_name, ' ')),
           lower(rtrim(estate_internal_no, ' ')), lower(rtrim(type_code, ' ')), lower(rtrim(type_text, ' '))
)
SELECT building_name, building_ref, estate_name, estate_internal_no, type_code, type_text,
       coalesce(trim("Plassering", ' '), '') AS "Plassering",
       coalesce(split_part("Status_extracolumn", '-@-@-', 1), '') AS status,
       CASE WHEN position('-@-@-' IN coalesce("Status_extracolumn", '')) > 0
            THEN substring("Status_extracolumn", position('-@-@-' IN "Status_extracolumn") + 5) ELSE '' END AS status_tekst,
       coalesce(split_part("Type slokkemiddel_extracolumn", '-@-@-', 1), '') AS middel,
       CASE WHEN position('-@-@-' IN coalesce("Type slokkemiddel_extracolumn", '')) > 0
            THEN substring("Type slokkemiddel_extracolumn", position('-@-@-' IN "Type slokkemiddel_extracolumn") + 5) ELSE '' END AS middel_tekst
FROM packed
