-- uses: screened_rows star_tables
SELECT 'dim_time' AS table_name, 'rows' AS metric, count(*) AS value FROM d_time
UNION ALL SELECT 'dim_users', 'rows', count(*) FROM d_users
UNION ALL SELECT 'dim_merchants', 'rows', count(*) FROM d_merchants
UNION ALL SELECT 'dim_payment_methods', 'rows', count(*) FROM d_pm
UNION ALL SELECT 'fact_transactions', 'rows', count(*) FROM facts
UNION ALL SELECT 'fact_transactions', 'null_time_key', count(*) FILTER (WHERE time_key IS NULL) FROM facts
UNION ALL SELECT 'fact_transactions', 'null_user_key', count(*) FILTER (WHERE user_key IS NULL) FROM facts
UNION ALL SELECT 'fact_transactions', 'null_merchant_key', count(*) FILTER (WHERE merchant_key IS NULL) FROM facts
UNION ALL SELECT 'fact_transactions', 'null_payment_method_key', count(*) FILTER (WHERE payment_method_key IS NULL) FROM facts
