-- uses: screened_rows
, sold AS (
  SELECT batch_file, line_no, CAST(ts AS DATE) AS event_date, currency, amount,
    CAST(strptime(regexp_extract(batch_file, 'transactions_(\d{8})', 1), '%Y%m%d') AS DATE) AS landed
  FROM (SELECT * FROM cleaned QUALIFY transaction_id IS NULL
        OR row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1)
  WHERE ts IS NOT NULL AND trim(status) = 'approved'
),
days AS (SELECT landed AS report_date FROM sold UNION SELECT CAST(published_at AS DATE) FROM fx_rates),
rates AS (
  SELECT p.currency, p.event_date, d.report_date,
    arg_max(f.usd_per_unit, (f.rate_date, f.published_at, f.usd_per_unit)) AS rate
  FROM (SELECT DISTINCT currency, event_date FROM sold) p CROSS JOIN days d
  JOIN fx_rates f ON f.currency = p.currency AND f.rate_date <= p.event_date
    AND f.rate_date >= p.event_date - INTERVAL 7 DAY AND CAST(f.published_at AS DATE) <= d.report_date
  GROUP BY ALL
),
reported AS (
  SELECT s.*, d.report_date, CASE WHEN s.currency = 'USD' THEN 1.0 ELSE r.rate END AS usd_per_unit,
    lag(CASE WHEN s.currency = 'USD' THEN 1.0 ELSE r.rate END)
      OVER (PARTITION BY s.batch_file, s.line_no ORDER BY d.report_date) AS day_before
  FROM sold s JOIN days d ON d.report_date >= s.landed
  LEFT JOIN rates r ON r.currency = s.currency AND r.event_date = s.event_date AND r.report_date = d.report_date
)
SELECT event_date, report_date, count(*) FILTER (WHERE landed = report_date) AS new_rows,
  count(*) FILTER (WHERE landed < report_date AND usd_per_unit IS DISTINCT FROM day_before) AS revalued_rows,
  count(*) AS total_rows, count(*) FILTER (WHERE amount * usd_per_unit IS NULL) AS unconverted_rows,
  coalesce(sum(amount * usd_per_unit), 0) AS total_usd
FROM reported GROUP BY event_date, report_date HAVING new_rows > 0 OR revalued_rows > 0
