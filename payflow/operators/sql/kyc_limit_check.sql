WITH c AS (
  SELECT user_id, kyc_level, transaction_limit_daily, kyc_verified,
    CASE kyc_level WHEN 'advanced' THEN transaction_limit_daily BETWEEN 50000 AND 99999
      WHEN 'intermediate' THEN transaction_limit_daily BETWEEN 10000 AND 49999
      WHEN 'basic' THEN transaction_limit_daily BETWEEN 1000 AND 9999
      WHEN 'none' THEN transaction_limit_daily = 500 END AS limit_ok,
    kyc_verified = (kyc_level <> 'none') AS verified_ok
  FROM app_users
)
SELECT * FROM c WHERE NOT coalesce(limit_ok, false) OR NOT coalesce(verified_ok, false)
