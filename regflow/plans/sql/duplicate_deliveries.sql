-- Listener lines repeating an earlier line (same trimmed text) of the same run.
WITH lines AS (
  SELECT doc_id, run_id, landed_at, regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM landing WHERE channel = 'hub_listen' AND length(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 2
),
firsts AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY run_id, text ORDER BY landed_at, doc_id) AS first_doc_id FROM lines
)
SELECT doc_id, run_id, first_doc_id FROM firsts WHERE doc_id <> first_doc_id
