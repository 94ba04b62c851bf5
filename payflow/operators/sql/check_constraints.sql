-- uses: screened_rows
, c AS (
  SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id_not_null,
    count(*) FILTER (WHERE length(transaction_id) > 50) AS transaction_id_length,
    count(*) FILTER (WHERE amount IS NULL) AS amount_not_null,
    count(*) FILTER (WHERE amount IS NOT NULL
      AND (TRY_CAST(amount AS DECIMAL(22,2)) IS NULL
           OR abs(TRY_CAST(amount AS DECIMAL(22,2))) >= 100000000)) AS amount_range,
    count(*) FILTER (WHERE length(status) > 50) AS status_length,
    count(*) FILTER (WHERE length(response_code) > 10) AS response_code_length,
    count(*) FILTER (WHERE length(response_message) > 255) AS response_message_length,
    count(*) FILTER (WHERE length(country) > 5) AS country_length,
    count(*) FILTER (WHERE length(device_type) > 50) AS device_type_length,
    count(*) FILTER (WHERE length(category) > 100) AS category_length,
    count(*) FILTER (WHERE payment_method IS NULL) AS payment_method_not_null,
    count(*) FILTER (WHERE length(payment_method) > 100) AS payment_method_length,
    count(*) FILTER (WHERE length(payment_provider) > 100) AS payment_provider_length
  FROM normal
),
r AS (
  SELECT coalesce(sum(n - 1), 0) AS pk_repeat FROM
    (SELECT count(*) AS n FROM normal WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
)
SELECT t.table_name, t.constraint_name, CAST(t.violations AS BIGINT) AS violations FROM (
  SELECT 'fact_transactions' AS table_name, 'pk_repeat' AS constraint_name, pk_repeat AS violations FROM r
  UNION ALL SELECT 'fact_transactions', 'transaction_id_not_null', transaction_id_not_null FROM c
  UNION ALL SELECT 'fact_transactions', 'transaction_id_length', transaction_id_length FROM c
  UNION ALL SELECT 'fact_transactions', 'amount_not_null', amount_not_null FROM c
  UNION ALL SELECT 'fact_transactions', 'amount_range', amount_range FROM c
  UNION ALL SELECT 'fact_transactions', 'status_length', status_length FROM c
  UNION ALL SELECT 'fact_transactions', 'response_code_length', response_code_length FROM c
  UNION ALL SELECT 'fact_transactions', 'response_message_length', response_message_length FROM c
  UNION ALL SELECT 'dim_users', 'country_length', country_length FROM c
  UNION ALL SELECT 'dim_users', 'device_type_length', device_type_length FROM c
  UNION ALL SELECT 'dim_merchants', 'category_length', category_length FROM c
  UNION ALL SELECT 'dim_payment_methods', 'payment_method_not_null', payment_method_not_null FROM c
  UNION ALL SELECT 'dim_payment_methods', 'payment_method_length', payment_method_length FROM c
  UNION ALL SELECT 'dim_payment_methods', 'payment_provider_length', payment_provider_length FROM c
) t
