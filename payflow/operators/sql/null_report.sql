WITH m AS (
  SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE "transaction_id" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'merchant_id' AS column_name, count(*) FILTER (WHERE "merchant_id" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'amount' AS column_name, count(*) FILTER (WHERE "amount" IS NULL OR isnan("amount")) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'currency' AS column_name, count(*) FILTER (WHERE "currency" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE "payment_method" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'payment_provider' AS column_name, count(*) FILTER (WHERE "payment_provider" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'response_code' AS column_name, count(*) FILTER (WHERE "response_code" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'response_message' AS column_name, count(*) FILTER (WHERE "response_message" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'fee_percentage' AS column_name, count(*) FILTER (WHERE "fee_percentage" IS NULL OR isnan("fee_percentage")) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'transaction_fee' AS column_name, count(*) FILTER (WHERE "transaction_fee" IS NULL OR isnan("transaction_fee")) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'net_amount' AS column_name, count(*) FILTER (WHERE "net_amount" IS NULL OR isnan("net_amount")) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'device_type' AS column_name, count(*) FILTER (WHERE "device_type" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'ip_address' AS column_name, count(*) FILTER (WHERE "ip_address" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'user_agent' AS column_name, count(*) FILTER (WHERE "user_agent" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'attempt_number' AS column_name, count(*) FILTER (WHERE "attempt_number" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'processing_time_ms' AS column_name, count(*) FILTER (WHERE "processing_time_ms" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'three_ds_verified' AS column_name, count(*) FILTER (WHERE "three_ds_verified" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'installments' AS column_name, count(*) FILTER (WHERE "installments" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'category' AS column_name, count(*) FILTER (WHERE "category" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'is_international' AS column_name, count(*) FILTER (WHERE "is_international" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'settlement_date' AS column_name, count(*) FILTER (WHERE "settlement_date" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'batch_file' AS column_name, count(*) FILTER (WHERE "batch_file" IS NULL) AS null_count FROM raw_transactions
  UNION ALL
  SELECT 'line_no' AS column_name, count(*) FILTER (WHERE "line_no" IS NULL) AS null_count FROM raw_transactions
),
total AS (SELECT count(*) AS n FROM raw_transactions)
SELECT column_name, null_count,
  CAST(round(CAST(null_count AS DECIMAL(20,0)) * 100 / n, 2) AS DECIMAL(5,2)) AS null_pct,
  CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM m, total WHERE null_count > 0
