WITH days AS (
  SELECT *, date_diff('day', CAST(last_used AS DATE), DATE '2026-09-30') AS unused_days FROM payment_instruments
),
found AS (
  SELECT payment_method_id, user_id, status,
    CASE WHEN status = 'active' AND last_used IS NULL
           THEN CASE WHEN transactions_count = 0 THEN 'never_used' ELSE 'last_use_unknown' END
         WHEN status = 'active' AND unused_days > 60 THEN 'long_unused'
         WHEN status = 'blocked' AND failed_attempts = 0 THEN 'no_failed_attempts' END AS finding,
    unused_days, transactions_count, failed_attempts
  FROM days
)
SELECT * FROM found WHERE finding IS NOT NULL
