-- uses: screened_rows
, v AS (
  SELECT payment_method, payment_provider, processing_time_ms,
    row_number() OVER (PARTITION BY payment_method, payment_provider ORDER BY processing_time_ms) AS rn,
    count(*) OVER (PARTITION BY payment_method, payment_provider) AS n
  FROM cleaned WHERE processing_time_ms IS NOT NULL
)
SELECT payment_method, payment_provider, max(n) AS rows,
  min(processing_time_ms) FILTER (WHERE rn * 100 >= n * 50) AS p50,
  min(processing_time_ms) FILTER (WHERE rn * 100 >= n * 95) AS p95,
  min(processing_time_ms) FILTER (WHERE rn * 100 >= n * 99) AS p99,
  max(processing_time_ms) AS max_ms
FROM v GROUP BY payment_method, payment_provider
