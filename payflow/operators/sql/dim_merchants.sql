-- uses: screened_rows star_tables
SELECT merchant_key, merchant_id, merchant_name, category FROM d_merchants
