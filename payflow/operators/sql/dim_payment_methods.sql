-- uses: screened_rows star_tables
SELECT payment_method_key, payment_method, payment_provider FROM d_pm
