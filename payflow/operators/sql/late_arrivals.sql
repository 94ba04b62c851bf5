-- uses: screened_rows
, a AS (
  SELECT strptime(regexp_extract(batch_file, 'transactions_(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S')
    AS arrival, ts FROM cleaned WHERE ts IS NOT NULL
)
SELECT CAST(arrival AS DATE) AS arrival_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch(arrival) - epoch(ts) > 3600) AS late_1h,
  count(*) FILTER (WHERE epoch(arrival) - epoch(ts) > 86400) AS late_1d,
  count(*) FILTER (WHERE epoch(arrival) - epoch(ts) > 604800) AS late_7d,
  CAST(max(epoch(arrival) - epoch(ts)) AS BIGINT) AS max_lag_seconds
FROM a GROUP BY CAST(arrival AS DATE)
