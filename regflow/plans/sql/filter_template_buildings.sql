-- Name contains "bygg a", or (type is Skole or Barnehage and certified 1995-01-01 .. 1999-01-01).
SELECT building_id, building_name, building_type, completion_cert
FROM building
WHERE coalesce(lower(rtrim(building_name, ' ')) LIKE '%bygg a%', false)
   OR (coalesce(lower(rtrim(building_type, ' ')) IN ('skole', 'barnehage'), false)
       AND coalesce(completion_cert BETWEEN TIMESTAMP '1995-01-01' AND TIMESTAMP '1999-01-01', false))
