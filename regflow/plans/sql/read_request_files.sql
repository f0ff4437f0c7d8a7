-- One row per request file with the parts of its request (null parts when it cannot be read).
WITH d AS (
  SELECT doc_id, source_name, landed_at, regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b FROM landing WHERE channel = 'folder'
),
env AS (
  SELECT doc_id, source_name, landed_at,
         CASE WHEN json_valid(b) AND json_type(b, '$.RTW') = 'OBJECT' THEN
           CASE WHEN json_type(b, '$.RTW.PAYLOAD') = 'VARCHAR' THEN json_extract_string(b, '$.RTW.PAYLOAD')
                ELSE CAST(json_extract(b, '$.RTW.PAYLOAD') AS VARCHAR) END
         END AS payload
  FROM d
),
req AS (
  SELECT *, coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS parse_ok FROM env
)
SELECT doc_id, source_name, landed_at, parse_ok,
       CASE WHEN parse_ok THEN coalesce(json_extract_string(payload, '$.request_name'), json_extract_string(payload, '$.topic')) END AS dataset,
       CASE WHEN parse_ok THEN json_extract_string(payload, '$.template') END AS template,
       CASE WHEN parse_ok THEN CAST(coalesce(json_array_length(payload, '$.filters'), 0) AS INTEGER) END AS n_filters,
       CASE WHEN parse_ok AND json_type(payload, '$.pivotfields') = 'ARRAY'
            THEN CAST(json_extract(payload, '$.pivotfields') AS VARCHAR[]) END AS pivotfields
FROM req
