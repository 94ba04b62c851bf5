-- uses: screened_rows
, firsts AS (
  SELECT ts FROM normal WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY strftime(ts, '%Y%m%d%H')
                             ORDER BY batch_file, line_no) = 1
)
SELECT CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key, ts AS full_timestamp,
  CAST(ts AS DATE) AS "date", CAST(year(ts) AS INTEGER) AS "year",
  CAST(quarter(ts) AS INTEGER) AS "quarter", CAST(month(ts) AS INTEGER) AS "month",
  CAST(day(ts) AS INTEGER) AS "day", CAST(hour(ts) AS INTEGER) AS "hour",
  CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
FROM firsts
