-- uses: screened_rows star_tables
SELECT m.merchant_id, CAST(f.time_key // 10000 AS INTEGER) AS year_month, count(*) AS approved_facts,
  CAST(coalesce(sum(f.amount), 0) AS DECIMAL(22,2)) AS amount_total,
  CAST(coalesce(sum(f.transaction_fee), 0) AS DECIMAL(22,2)) AS fee_total,
  CAST(coalesce(sum(f.net_amount), 0) AS DECIMAL(22,2)) AS net_total
FROM facts f JOIN d_merchants m ON m.merchant_key = f.merchant_key
WHERE f.status = 'approved' AND f.time_key IS NOT NULL
GROUP BY m.merchant_id, f.time_key // 10000
