-- Every building column as exported text: trimmed, null as the empty string.
SELECT coalesce(regexp_replace(CAST(building_id AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS building_id,
       coalesce(regexp_replace(CAST(estate_id AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS estate_id,
       coalesce(regexp_replace(CAST(building_name AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS building_name,
       coalesce(regexp_replace(CAST(street AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS street,
       coalesce(regexp_replace(CAST(municipality AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS municipality,
       coalesce(regexp_replace(CAST(cadastre AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS cadastre,
       coalesce(regexp_replace(CAST(building_type AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS building_type,
       coalesce(regexp_replace(CAST(year_built AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS year_built,
       coalesce(regexp_replace(CAST(completion_cert AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS completion_cert,
       coalesce(regexp_replace(CAST(extension AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS extension,
       coalesce(regexp_replace(CAST(rehabilitated AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS rehabilitated,
       coalesce(regexp_replace(CAST(construction AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS construction,
       coalesce(regexp_replace(CAST(footprint AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS footprint,
       coalesce(regexp_replace(CAST(gross_area AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS gross_area,
       coalesce(regexp_replace(CAST(floors AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS floors,
       coalesce(regexp_replace(CAST(basement_attic AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS basement_attic,
       coalesce(regexp_replace(CAST(special_fire_object AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS special_fire_object,
       coalesce(regexp_replace(CAST(ref_no AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ref_no,
       coalesce(regexp_replace(CAST(listed AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS listed,
       coalesce(regexp_replace(CAST(rehab_year AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS rehab_year
FROM building
