-- Shared star-schema expressions: dimensions keyed densely in first-seen order, and the facts.
, u_first AS (
  SELECT user_id, country, device_type, batch_file, line_no
  FROM normal WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_file, line_no) = 1
),
d_users AS (
  SELECT row_number() OVER (ORDER BY batch_file, line_no) AS user_key, user_id, country, device_type
  FROM u_first
),
m_first AS (
  SELECT merchant_id, category, batch_file, line_no
  FROM normal WHERE merchant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY batch_file, line_no) = 1
),
d_merchants AS (
  SELECT row_number() OVER (ORDER BY batch_file, line_no) AS merchant_key, merchant_id,
    CAST(NULL AS VARCHAR) AS merchant_name, category
  FROM m_first
),
d_pm_first AS (
  SELECT payment_method, payment_provider, min((batch_file, line_no)) AS first_seen
  FROM normal WHERE payment_method IS NOT NULL GROUP BY payment_method, payment_provider
),
d_pm AS (
  SELECT row_number() OVER (ORDER BY first_seen) AS payment_method_key, payment_method,
    payment_provider FROM d_pm_first
),
d_time AS (
  SELECT CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key, ts AS full_timestamp,
    CAST(ts AS DATE) AS "date", CAST(year(ts) AS INTEGER) AS "year",
    CAST(quarter(ts) AS INTEGER) AS "quarter", CAST(month(ts) AS INTEGER) AS "month",
    CAST(day(ts) AS INTEGER) AS "day", CAST(hour(ts) AS INTEGER) AS "hour",
    CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
  FROM normal WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY strftime(ts, '%Y%m%d%H') ORDER BY batch_file, line_no) = 1
),
f_rows AS (
  SELECT * FROM normal
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
    AND abs(TRY_CAST(amount AS DECIMAL(22,2))) < 100000000
    AND length(transaction_id) <= 50 AND coalesce(length(status) <= 50, true) AND coalesce(length(response_code) <= 10, true)
    AND coalesce(length(response_message) <= 255, true)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
),
facts AS (
  SELECT f.transaction_id, CAST(strftime(f.ts, '%Y%m%d%H') AS INTEGER) AS time_key, u.user_key,
    m.merchant_key, p.payment_method_key,
    CAST(f.amount AS DECIMAL(10,2)) AS amount,
    TRY_CAST(f.transaction_fee AS DECIMAL(10,2)) AS transaction_fee,
    TRY_CAST(f.net_amount AS DECIMAL(10,2)) AS net_amount,
    f.installments, f.processing_time_ms, f.attempt_number, f.status, f.response_code,
    f.response_message, f.is_international
  FROM f_rows f
  LEFT JOIN d_users u ON u.user_id = f.user_id
  LEFT JOIN d_merchants m ON m.merchant_id = f.merchant_id
  LEFT JOIN d_pm p ON p.payment_method IS NOT DISTINCT FROM f.payment_method
    AND p.payment_provider IS NOT DISTINCT FROM f.payment_provider
)
