-- uses: screened_rows usd_amounts
, exposed AS (
  SELECT * FROM usd
  WHERE trim(status) = 'approved' AND suspicion_reason IS NOT NULL AND merchant_id IS NOT NULL
  QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
),
rates AS (SELECT merchant_id, min(chargeback_rate) AS chargeback_rate FROM merchants GROUP BY merchant_id),
losses AS (
  SELECT e.merchant_id, count(*) AS exposed_rows, count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted_rows,
    coalesce(sum(amount_usd), 0.0) AS exposed_usd, any_value(chargeback_rate) AS chargeback_rate
  FROM exposed e LEFT JOIN rates r ON r.merchant_id = e.merchant_id GROUP BY e.merchant_id
)
SELECT *, exposed_usd * chargeback_rate / 100 AS expected_loss_usd,
  CASE WHEN chargeback_rate IS NOT NULL
       THEN rank() OVER (ORDER BY exposed_usd * chargeback_rate / 100 DESC NULLS LAST) END AS loss_rank
FROM losses
