-- uses: screened_rows
, load_checked AS (
  SELECT batch_file, line_no, transaction_id,
    CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
         WHEN amount IS NULL THEN 'null_amount'
         WHEN TRY_CAST(amount AS DECIMAL(22,2)) IS NULL
              OR abs(TRY_CAST(amount AS DECIMAL(22,2))) >= 100000000 THEN 'amount_out_of_range'
         WHEN length(transaction_id) > 50 OR length(status) > 50 OR length(response_code) > 10 OR length(response_message) > 255
              THEN 'text_too_long' END AS reason
  FROM normal
)
SELECT batch_file, line_no, transaction_id, 'clean' AS stage, 'bad_timestamp' AS reason
FROM checked WHERE bad_ts
UNION ALL
SELECT batch_file, line_no, transaction_id, 'load', reason FROM load_checked WHERE reason IS NOT NULL
