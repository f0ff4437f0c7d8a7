-- The n-th sender event of each run beside the n-th listener event.
WITH ev AS (
  SELECT doc_id, run_id, thread_no, landed_at, thread_no > 0 AS sender
  FROM landing WHERE channel IN ('hub_send', 'hub_listen')
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id, sender ORDER BY landed_at, doc_id) AS n FROM ev WHERE sender IS NOT NULL)
SELECT coalesce(s.run_id, l.run_id) AS run_id, CAST(coalesce(s.n, l.n) AS INTEGER) AS n,
       s.doc_id AS sender_doc_id, s.thread_no AS sender_thread, l.doc_id AS listener_doc_id
FROM (SELECT * FROM numbered WHERE sender) s
FULL OUTER JOIN (SELECT * FROM numbered WHERE NOT sender) l ON s.run_id IS NOT DISTINCT FROM l.run_id AND s.n = l.n
