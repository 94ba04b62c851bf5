-- uses: screened_rows
, firsts AS (
  SELECT * REPLACE (trim(status) AS status) FROM cleaned
  QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
),
in_order AS (
  SELECT *, row_number() OVER u AS place, lag(status) OVER u AS status_before, lag(ts) OVER u AS ts_before,
    {'ts': lead(ts) OVER u, 'status': lead(status) OVER u, 'amount': lead(amount) OVER u} AS next
  FROM firsts WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW u AS (PARTITION BY user_id ORDER BY ts, batch_file, line_no)
),
runs AS (
  SELECT *, sum(CASE WHEN status = 'declined' AND status_before = 'declined'
                      AND ts <= ts_before + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY place) AS run
  FROM in_order
),
ends AS (
  SELECT user_id, arg_min(batch_file, place) AS batch_file, arg_min(line_no, place) AS line_no,
    min(ts) AS first_declined, max(ts) AS last_declined, count(*) AS declines,
    count(DISTINCT merchant_id) AS merchants, arg_max(next, place) AS next
  FROM runs WHERE status = 'declined' GROUP BY user_id, run HAVING count(*) >= 2
)
SELECT * EXCLUDE (next),
  CASE WHEN next.ts <= last_declined + INTERVAL 24 HOUR THEN next.status END AS next_status,
  CASE WHEN next.ts <= last_declined + INTERVAL 24 HOUR THEN next.amount END AS next_amount
FROM ends
