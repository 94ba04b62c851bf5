-- uses: screened_rows usd_amounts
, firsts AS (
  SELECT * FROM usd
  QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
),
daily AS (
  SELECT merchant_id, CAST(ts AS DATE) AS event_date, sum(amount_usd) AS volume_usd
  FROM firsts
  WHERE trim(status) = 'approved' AND merchant_id IS NOT NULL AND ts IS NOT NULL AND amount_usd IS NOT NULL
  GROUP BY merchant_id, CAST(ts AS DATE)
)
SELECT d.merchant_id, d.event_date, any_value(d.volume_usd) AS volume_usd, count(*) AS active_days,
  avg(b.volume_usd) AS usual_usd
FROM daily d JOIN daily b ON b.merchant_id = d.merchant_id
  AND b.event_date < d.event_date AND b.event_date >= d.event_date - INTERVAL 28 DAY
GROUP BY d.merchant_id, d.event_date
HAVING count(*) >= 7 AND any_value(d.volume_usd) > 10 * avg(b.volume_usd)
