-- uses: screened_rows
, latest AS (
  SELECT rate_date, currency, arg_max(usd_per_unit, (published_at, usd_per_unit)) AS usd_per_unit
  FROM fx_rates GROUP BY rate_date, currency
),
as_of AS (
  SELECT c.batch_file, c.line_no, c.currency, c.amount,
    (SELECT max(l.rate_date) FROM latest l
     WHERE l.currency = c.currency AND l.rate_date <= CAST(c.ts AS DATE)
       AND l.rate_date >= CAST(c.ts AS DATE) - INTERVAL 7 DAY) AS found_date
  FROM cleaned c
)
SELECT a.batch_file, a.line_no, a.currency,
  CASE WHEN a.currency = 'USD' THEN NULL ELSE a.found_date END AS rate_date,
  CASE WHEN a.currency = 'USD' THEN 1.0 ELSE l.usd_per_unit END AS usd_per_unit,
  a.amount * CASE WHEN a.currency = 'USD' THEN 1.0 ELSE l.usd_per_unit END AS amount_usd
FROM as_of a LEFT JOIN latest l ON l.currency = a.currency AND l.rate_date = a.found_date
