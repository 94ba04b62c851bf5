-- uses: screened_rows
, m AS (
  SELECT merchant_id, count(*) AS total_rows, count(suspicion_reason) AS flagged_rows,
    CAST(coalesce(sum(CAST(amount AS DECIMAL(22,2))) FILTER (WHERE suspicion_reason IS NOT NULL), 0)
      AS DECIMAL(22,2)) AS flagged_amount
  FROM screened WHERE merchant_id IS NOT NULL GROUP BY merchant_id
  HAVING count(suspicion_reason) > 0
)
SELECT CAST(row_number() OVER (ORDER BY flagged_amount DESC, merchant_id) AS INTEGER) AS rank,
  merchant_id, total_rows, flagged_rows, flagged_amount,
  flagged_rows / total_rows AS flagged_share
FROM m ORDER BY flagged_amount DESC, merchant_id LIMIT 20
