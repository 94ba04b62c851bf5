-- uses: screened_rows
, k AS (
  SELECT batch_file, line_no, transaction_id, status, amount, fee_percentage, transaction_fee,
    net_amount, coalesce(lower(status) = 'approved', false) AS approved
  FROM kept WHERE amount IS NOT NULL AND NOT isnan(amount)
),
e AS (
  SELECT *,
    CAST(CASE WHEN approved THEN round(CAST(amount AS DECIMAL(38,10))
      * TRY_CAST(fee_percentage AS DECIMAL(38,10)) / 100, 2) ELSE 0 END AS DECIMAL(22,2)) AS expected_fee
  FROM k
),
f AS (
  SELECT *, CAST(CASE WHEN approved THEN CAST(amount AS DECIMAL(38,10)) - expected_fee ELSE 0 END
    AS DECIMAL(22,2)) AS expected_net FROM e
)
SELECT batch_file, line_no, transaction_id, status, amount, fee_percentage, transaction_fee,
  expected_fee, net_amount, expected_net
FROM f
WHERE coalesce(transaction_fee IS NULL OR isnan(transaction_fee)
      OR (expected_fee IS NOT NULL AND TRY_CAST(transaction_fee AS DECIMAL(38,10)) IS NULL)
      OR abs(TRY_CAST(transaction_fee AS DECIMAL(38,10)) - expected_fee) > 0.01
      OR net_amount IS NULL OR isnan(net_amount)
      OR (expected_net IS NOT NULL AND TRY_CAST(net_amount AS DECIMAL(38,10)) IS NULL)
      OR abs(TRY_CAST(net_amount AS DECIMAL(38,10)) - expected_net) > 0.01, false)
