-- uses: screened_rows star_tables
SELECT user_key, user_id, country, device_type FROM d_users
