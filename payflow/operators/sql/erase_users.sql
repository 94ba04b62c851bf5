-- uses: screened_rows star_tables
, stored AS (
  SELECT 'raw_transactions' AS table_name, user_id FROM raw_transactions
  UNION ALL SELECT CASE WHEN suspicion_reason IS NULL THEN 'processed' ELSE 'suspicious' END, user_id FROM screened
  UNION ALL SELECT 'dim_users', user_id FROM d_users
  UNION ALL SELECT 'app_users', user_id FROM app_users
  UNION ALL SELECT 'payment_instruments', user_id FROM payment_instruments
),
counted AS (
  SELECT table_name, count(*) AS stored_rows, count(*) FILTER (WHERE user_id IN
    (SELECT user_id FROM app_users WHERE account_status = 'inactive')) AS erased
  FROM stored GROUP BY table_name
)
SELECT table_name, stored_rows,
  CASE WHEN table_name IN ('app_users', 'payment_instruments') THEN 0 ELSE erased END AS changed_rows,
  CASE WHEN table_name IN ('app_users', 'payment_instruments') THEN erased ELSE 0 END AS removed_rows
FROM counted
