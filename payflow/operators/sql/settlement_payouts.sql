-- uses: screened_rows
, facts AS (
  SELECT * FROM normal
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
    AND abs(TRY_CAST(amount AS DECIMAL(22,2))) < 100000000
    AND coalesce(length(status) <= 50, true) AND coalesce(length(response_code) <= 10, true)
    AND coalesce(length(response_message) <= 255, true)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
)
SELECT merchant_id, settlement_date, count(*) AS transactions,
  CAST(coalesce(sum(TRY_CAST(net_amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS payout
FROM facts WHERE status = 'approved' AND merchant_id IS NOT NULL AND settlement_date IS NOT NULL
GROUP BY merchant_id, settlement_date
