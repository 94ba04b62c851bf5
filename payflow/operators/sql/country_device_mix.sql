-- uses: screened_rows star_tables
SELECT u.country, u.device_type, count(DISTINCT f.user_key) AS users, count(*) AS facts,
  CAST(coalesce(sum(f.amount), 0) AS DECIMAL(22,2)) AS amount_total
FROM facts f JOIN d_users u ON u.user_key = f.user_key
GROUP BY u.country, u.device_type
