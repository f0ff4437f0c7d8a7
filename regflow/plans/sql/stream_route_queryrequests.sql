-- Received hub lines that are query requests.
SELECT doc_id, landed_at, refid, ts, payload FROM (
WITH d AS (
  SELECT doc_id, channel, landed_at, regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM landing WHERE channel = 'hub_listen' AND length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 2
),
env AS (SELECT * FROM d WHERE json_valid(b) AND json_type(b, '$.RTW') = 'OBJECT')
SELECT * FROM (
SELECT doc_id, channel, landed_at,
       json_extract_string(b, '$.RTW.TIMESTAMP') AS ts,
       coalesce(json_extract_string(b, '$.RTW.SENDER'), json_extract_string(b, '$.RTW.SENTFROM')) AS sender,
       coalesce(json_extract_string(b, '$.RTW.RECEIVER'), json_extract_string(b, '$.RTW.MOTTAKER')) AS receiver,
       coalesce(json_extract_string(b, '$.RTW.TOPIC'), json_extract_string(b, '$.RTW.TEMA')) AS topic,
       json_extract_string(b, '$.RTW.REFID') AS refid,
       CASE WHEN json_type(b, '$.RTW.PAYLOAD') IN ('VARCHAR', 'NULL') THEN json_extract_string(b, '$.RTW.PAYLOAD')
            ELSE CAST(json_extract(b, '$.RTW.PAYLOAD') AS VARCHAR) END AS payload
FROM env
)
WHERE topic = 'queryrequest'
)
