-- uses: screened_rows star_tables
SELECT t."date", t."hour", p.payment_method, count(*) AS facts,
  CAST(coalesce(sum(f.amount), 0) AS DECIMAL(22,2)) AS amount_total
FROM facts f JOIN d_time t ON t.time_key = f.time_key
JOIN d_pm p ON p.payment_method_key = f.payment_method_key
GROUP BY t."date", t."hour", p.payment_method
