-- Per hub run: sequence number, microseconds since the previous event and since the first.
SELECT doc_id, run_id, thread_no,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       coalesce(epoch_us(landed_at) - epoch_us(lag(landed_at) OVER w), 0) AS delta_us,
       epoch_us(landed_at) - epoch_us(min(landed_at) OVER (PARTITION BY run_id)) AS elapsed_us
FROM landing
WHERE channel IN ('hub_send', 'hub_listen')
WINDOW w AS (PARTITION BY run_id ORDER BY landed_at, doc_id)
