-- Buildings whose name contains the pattern sk_le%bygg, case ignored.
SELECT building_id, building_name, building_type, completion_cert
FROM building
WHERE lower(rtrim(building_name, ' ')) LIKE '%sk_le%bygg%'
