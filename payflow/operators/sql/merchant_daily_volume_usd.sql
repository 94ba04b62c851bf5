-- uses: screened_rows
, latest AS (
  SELECT rate_date, currency, arg_max(usd_per_unit, (published_at, usd_per_unit)) AS usd_per_unit
  FROM fx_rates GROUP BY rate_date, currency
),
conv AS (
  SELECT c.batch_file, c.line_no, c.merchant_id, CAST(c.ts AS DATE) AS event_date,
    CASE WHEN c.currency = 'USD' THEN 1.0 ELSE
      (SELECT arg_max(l.usd_per_unit, l.rate_date) FROM latest l
       WHERE l.currency = c.currency AND l.rate_date <= CAST(c.ts AS DATE)
         AND l.rate_date >= CAST(c.ts AS DATE) - INTERVAL 7 DAY) END AS rate,
    c.amount
  FROM cleaned c
  WHERE c.status = 'approved' AND c.merchant_id IS NOT NULL AND c.ts IS NOT NULL
)
SELECT merchant_id, event_date, count(*) AS approved_rows,
  count(*) FILTER (WHERE amount * rate IS NULL) AS unconverted_rows,
  CAST(coalesce(sum(TRY_CAST(amount * rate AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS approved_usd
FROM conv GROUP BY merchant_id, event_date
