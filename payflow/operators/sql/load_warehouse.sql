-- uses: screened_rows star_tables
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM d_time
UNION ALL SELECT 'dim_users', count(*) FROM d_users
UNION ALL SELECT 'dim_merchants', count(*) FROM d_merchants
UNION ALL SELECT 'dim_payment_methods', count(*) FROM d_pm
UNION ALL SELECT 'fact_transactions', count(*) FROM facts
