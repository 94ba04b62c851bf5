WITH l AS (SELECT DISTINCT user_id, merchant_id, batch_file, line_no FROM raw_transactions)
SELECT 'transaction_user' AS ref_type, user_id AS id, count(*) AS rows, min(batch_file) AS first_seen
FROM (SELECT DISTINCT user_id, batch_file, line_no FROM l) x
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users) GROUP BY user_id
UNION ALL
SELECT 'transaction_merchant', merchant_id, count(*), min(batch_file)
FROM (SELECT DISTINCT merchant_id, batch_file, line_no FROM l) y
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY merchant_id
UNION ALL
SELECT 'instrument_user', user_id, count(DISTINCT payment_method_id), NULL
FROM payment_instruments WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM app_users) GROUP BY user_id
