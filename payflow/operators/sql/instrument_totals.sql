SELECT count(*) AS instruments, count(*) FILTER (WHERE is_default) AS default_instruments,
  avg(transactions_count) AS mean_transactions,
  CAST(coalesce(sum(CAST(total_amount_processed AS DECIMAL(22,2))), 0) AS DECIMAL(22,2))
    AS total_amount_processed
FROM payment_instruments
