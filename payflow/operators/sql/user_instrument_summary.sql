WITH p AS (
  SELECT user_id, count(*) AS instruments, count(*) FILTER (WHERE status = 'active') AS active,
    count(*) FILTER (WHERE is_default) AS defaults
  FROM payment_instruments GROUP BY user_id
)
SELECT u.user_id, coalesce(p.instruments, 0) AS instruments, coalesce(p.active, 0) AS active,
  coalesce(p.defaults, 0) AS defaults, coalesce(p.defaults, 0) > 1 AS multiple_defaults,
  u.payment_methods_count AS declared_count
FROM app_users u LEFT JOIN p ON p.user_id = u.user_id
