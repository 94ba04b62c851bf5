-- Screened rows with amount_usd at the latest rate of the seven days up to their own.
, fx_latest AS (
  SELECT rate_date, currency, arg_max(usd_per_unit, (published_at, usd_per_unit)) AS usd_per_unit
  FROM fx_rates GROUP BY rate_date, currency
),
usd AS (
  SELECT s.*, s.amount * CASE WHEN s.currency = 'USD' THEN 1.0 ELSE
    (SELECT arg_max(l.usd_per_unit, l.rate_date) FROM fx_latest l
     WHERE l.currency = s.currency AND l.rate_date <= CAST(s.ts AS DATE)
       AND l.rate_date >= CAST(s.ts AS DATE) - INTERVAL 7 DAY) END AS amount_usd
  FROM screened s
)
