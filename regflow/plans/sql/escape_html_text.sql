-- Payload values escaped for an HTML report.
WITH d AS (
  SELECT doc_id, regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b FROM landing WHERE channel IN ('folder', 'hub_send', 'hub_listen')
),
env AS (
  SELECT doc_id, coalesce(json_extract_string(b, '$.RTW.TOPIC'), json_extract_string(b, '$.RTW.TEMA')) AS topic,
         CASE WHEN json_type(b, '$.RTW.PAYLOAD') = 'VARCHAR' THEN json_extract_string(b, '$.RTW.PAYLOAD')
              ELSE CAST(json_extract(b, '$.RTW.PAYLOAD') AS VARCHAR) END AS payload
  FROM d WHERE json_valid(b) AND json_type(b, '$.RTW') = 'OBJECT'
),
obj AS (SELECT * FROM env WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
kv AS (
  SELECT doc_id, topic, e.key AS key,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END AS value
  FROM obj, json_each(obj.payload) AS e
  WHERE trim(e.key, ' ') <> ''
)
SELECT doc_id, key, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(value, '<', '&lt;'), '>', '&gt;'), 'Ã¦', '&aelig;'), 'Ã¸', '&oslash;'), 'Ã¥', '&aring;'), 'Ã†', '&AElig;'), 'Ã˜', '&Oslash;'), 'Ã…', '&Aring;'), 'Ã&#134;', '&AElig;'), 'Ã&#152;', '&Oslash;'), 'Ã&#133;', '&Aring;'), 'Æ', '&AElig;'), 'æ', '&aelig;'), 'Ø', '&Oslash;'), 'ø', '&oslash;'), 'Å', '&Aring;'), 'å', '&aring;') AS escaped
FROM kv WHERE value IS NOT NULL
