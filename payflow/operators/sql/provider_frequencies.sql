SELECT payment_type, provider, count(*) AS rows,
  CAST(row_number() OVER (PARTITION BY payment_type ORDER BY count(*) DESC, provider ASC NULLS LAST)
    AS INTEGER) AS rank
FROM payment_instruments GROUP BY payment_type, provider
