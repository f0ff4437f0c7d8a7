-- Properties whose name contains "skole" and place name contains "li", as exported text.
WITH p AS (
  SELECT e.estate_id, e.estate_name, e.internal_no, e.postcode, pa.place_name
  FROM estate e LEFT JOIN postal_area pa ON rtrim(e.postcode, ' ') = rtrim(pa.postcode, ' ')
  WHERE e.tenant_id = 30
)
SELECT CAST(estate_id AS VARCHAR) AS estate_id, coalesce(regexp_replace(estate_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS estate_name,
       coalesce(regexp_replace(internal_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS internal_no, coalesce(regexp_replace(postcode, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS postcode,
       coalesce(regexp_replace(place_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS place_name
FROM p
WHERE lower(rtrim(estate_name, ' ')) LIKE '%skole%' AND lower(rtrim(place_name, ' ')) LIKE '%li%'
