-- uses: screened_rows
, firsts AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
),
spend AS (
  SELECT user_id, CAST(ts AS DATE) AS event_date, count(*) AS approved_rows,
    CAST(sum(CAST(amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS approved_amount
  FROM firsts WHERE status = 'approved' AND user_id IS NOT NULL AND ts IS NOT NULL
    AND amount IS NOT NULL
  GROUP BY user_id, CAST(ts AS DATE)
)
SELECT s.user_id, s.event_date, s.approved_rows, s.approved_amount, u.transaction_limit_daily,
  CAST(s.approved_amount - u.transaction_limit_daily AS DECIMAL(22,2)) AS excess
FROM spend s JOIN app_users u ON u.user_id = s.user_id
WHERE u.transaction_limit_daily IS NOT NULL AND s.approved_amount > u.transaction_limit_daily
