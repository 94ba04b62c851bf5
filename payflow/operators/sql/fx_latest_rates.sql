SELECT rate_date, currency,
  arg_max(usd_per_unit, (published_at, usd_per_unit)) AS usd_per_unit,
  arg_max(source, (published_at, usd_per_unit)) AS source,
  max(published_at) AS published_at, count(*) AS versions
FROM fx_rates GROUP BY rate_date, currency
