-- uses: screened_rows
, firsts AS (
  SELECT * FROM cleaned WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
  UNION ALL SELECT * FROM cleaned WHERE transaction_id IS NULL
),
w AS (
  SELECT user_id, amount,
    time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE * k AS window_start
  FROM firsts, (VALUES (0), (1)) t(k)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS rows,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS amount_total
FROM w GROUP BY user_id, window_start HAVING count(*) > 5
