-- uses: screened_rows
SELECT merchant_id, CAST(ts AS DATE) AS event_date, count(*) AS rows,
  count(*) FILTER (WHERE status = 'approved') AS approved,
  count(*) FILTER (WHERE status = 'declined') AS declined,
  count(suspicion_reason) AS flagged,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS amount_total,
  CAST(coalesce(sum(TRY_CAST(transaction_fee AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS fee_total
FROM screened WHERE merchant_id IS NOT NULL AND ts IS NOT NULL
GROUP BY merchant_id, CAST(ts AS DATE)
