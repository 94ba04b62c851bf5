-- uses: screened_rows
, p AS (
  SELECT batch_file, line_no, transaction_id, status, CAST(ts AS DATE) AS event_date,
    settlement_date, coalesce(status = 'approved', false) AS approved FROM cleaned
)
SELECT batch_file, line_no, transaction_id, status, event_date, settlement_date,
  CASE WHEN approved AND settlement_date IS NULL THEN 'missing'
       WHEN NOT approved AND settlement_date IS NOT NULL THEN 'unexpected'
       WHEN approved AND event_date IS NOT NULL
            AND date_diff('day', event_date, settlement_date) NOT IN (1, 2) THEN 'out_of_range'
  END AS problem
FROM p
WHERE (approved AND settlement_date IS NULL) OR (NOT approved AND settlement_date IS NOT NULL)
   OR (approved AND event_date IS NOT NULL AND settlement_date IS NOT NULL
       AND date_diff('day', event_date, settlement_date) NOT IN (1, 2))
