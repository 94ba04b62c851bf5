-- uses: screened_rows
, d AS (
  SELECT batch_file, line_no, currency, country, is_international,
    CASE country WHEN 'MX' THEN 'MXN' WHEN 'BR' THEN 'BRL' WHEN 'CO' THEN 'COP'
      WHEN 'AR' THEN 'ARS' WHEN 'CL' THEN 'CLP' WHEN 'PE' THEN 'PEN' ELSE 'USD' END AS local_currency
  FROM cleaned
)
SELECT batch_file, line_no, local_currency,
  CASE WHEN currency IS NOT NULL THEN currency = local_currency OR currency = 'USD' END AS currency_ok,
  CASE WHEN currency IS NOT NULL THEN currency = 'USD' AND NOT coalesce(country = 'US', false) END
    AS international_expected,
  is_international = (CASE WHEN currency IS NOT NULL THEN currency = 'USD'
    AND NOT coalesce(country = 'US', false) END) AS international_ok
FROM d
