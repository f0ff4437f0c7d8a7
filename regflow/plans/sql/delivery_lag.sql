-- Microseconds from each received envelope's stated send time to its landing.
WITH d AS (
  SELECT doc_id, landed_at, regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b FROM landing WHERE channel = 'hub_listen'
),
env AS (
  SELECT doc_id, landed_at, json_extract_string(b, '$.RTW.TIMESTAMP') AS ts, json_extract_string(b, '$.RTW.REFID') AS refid
  FROM d WHERE json_valid(b) AND json_type(b, '$.RTW') = 'OBJECT'
)
SELECT doc_id, refid, CAST(ts AS TIMESTAMP) AS sent_at, landed_at,
       epoch_us(landed_at) - epoch_us(CAST(ts AS TIMESTAMP)) AS lag_us
FROM env
WHERE regexp_matches(ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
