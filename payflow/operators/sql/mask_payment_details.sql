WITH m AS (
  SELECT payment_method_id, payment_type, masked_details,
    CASE WHEN payment_type = 'ewallet' THEN CASE WHEN contains(masked_details, '@') THEN masked_details END
         ELSE '****' || last_four_digits END AS expected_masked
  FROM payment_instruments
)
SELECT payment_method_id, payment_type, expected_masked,
  masked_details IS NOT DISTINCT FROM expected_masked AS masked_ok
FROM m
