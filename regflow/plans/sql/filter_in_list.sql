-- Buildings whose type is Skole, barnehage or Kirke, case and trailing spaces ignored.
SELECT building_id, building_name, building_type, completion_cert
FROM building
WHERE lower(rtrim(building_type, ' ')) IN ('skole', 'barnehage', 'kirke')
