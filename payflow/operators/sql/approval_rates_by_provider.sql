-- uses: screened_rows
SELECT payment_method, payment_provider, count(*) AS rows,
  count(*) FILTER (WHERE status = 'approved') AS approved,
  count(*) FILTER (WHERE status = 'declined') AS declined,
  CAST(round(CAST(count(*) FILTER (WHERE status = 'approved') AS DECIMAL(20,0)) * 100
    / count(*), 2) AS DECIMAL(5,2)) AS approval_pct
FROM cleaned GROUP BY payment_method, payment_provider
