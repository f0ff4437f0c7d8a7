-- Buildings certified from 1995-01-01 00:00 to 1999-01-01 00:00 inclusive.
SELECT building_id, building_name, building_type, completion_cert
FROM building
WHERE completion_cert BETWEEN TIMESTAMP '1995-01-01 00:00:00' AND TIMESTAMP '1999-01-01 00:00:00'
