SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'payment_type' AS column_name, payment_type AS value FROM payment_instruments
  UNION ALL SELECT 'status', status FROM payment_instruments
  UNION ALL SELECT 'country', country FROM payment_instruments
) WHERE value IS NOT NULL GROUP BY column_name, value
