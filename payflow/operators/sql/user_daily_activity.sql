-- uses: screened_rows
, firsts AS (
  SELECT * FROM cleaned WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
  UNION ALL SELECT * FROM cleaned WHERE transaction_id IS NULL
)
SELECT user_id, CAST(ts AS DATE) AS event_date, count(*) AS rows,
  count(*) FILTER (WHERE status = 'approved') AS approved,
  count(*) FILTER (WHERE status = 'declined') AS declined,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS amount_total,
  count(DISTINCT merchant_id) AS merchants, count(DISTINCT ip_address) AS ip_addresses
FROM firsts WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, CAST(ts AS DATE)
