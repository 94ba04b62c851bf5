-- uses: screened_rows
SELECT batch_file, line_no, transaction_id, 'rejected' AS zone, CAST(NULL AS VARCHAR) AS suspicion_reason
FROM checked WHERE bad_ts
UNION ALL
SELECT batch_file, line_no, transaction_id,
  CASE WHEN suspicion_reason IS NULL THEN 'processed' ELSE 'suspicious' END, suspicion_reason
FROM screened
