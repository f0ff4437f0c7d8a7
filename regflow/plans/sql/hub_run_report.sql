-- Each hub run side by side: the n-th sent and received texts with their sequence and timing.
WITH ev AS (
  SELECT doc_id, run_id, thread_no, landed_at, body,
         CAST(row_number() OVER w AS INTEGER) AS seq,
         coalesce(epoch_us(landed_at) - epoch_us(lag(landed_at) OVER w), 0) AS delta_us,
         epoch_us(landed_at) - epoch_us(min(landed_at) OVER (PARTITION BY run_id)) AS elapsed_us
  FROM landing WHERE channel IN ('hub_send', 'hub_listen')
  WINDOW w AS (PARTITION BY run_id ORDER BY landed_at, doc_id)
),
lanes AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, thread_no > 0 ORDER BY landed_at, doc_id) AS n
  FROM ev WHERE thread_no IS NOT NULL
)
SELECT coalesce(s.run_id, l.run_id) AS run_id, CAST(coalesce(s.n, l.n) AS INTEGER) AS n,
       s.body AS sender_text, s.seq AS sender_seq, s.delta_us AS sender_delta_us, s.elapsed_us AS sender_elapsed_us,
       l.body AS listener_text, l.seq AS listener_seq, l.delta_us AS listener_delta_us, l.elapsed_us AS listener_elapsed_us
FROM (SELECT * FROM lanes WHERE thread_no > 0) s
FULL OUTER JOIN (SELECT * FROM lanes WHERE thread_no = 0) l ON s.run_id IS NOT DISTINCT FROM l.run_id AND s.n = l.n
