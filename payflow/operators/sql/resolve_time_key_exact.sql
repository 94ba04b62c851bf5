-- uses: screened_rows
, facts AS (
  SELECT * FROM normal
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
    AND abs(TRY_CAST(amount AS DECIMAL(22,2))) < 100000000
    AND coalesce(length(status) <= 50, true) AND coalesce(length(response_code) <= 10, true)
    AND coalesce(length(response_message) <= 255, true)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_file, line_no) = 1
),
dt AS (
  SELECT CAST(strftime(ts, '%Y%m%d%H') AS INTEGER) AS time_key, ts AS full_timestamp
  FROM normal WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY strftime(ts, '%Y%m%d%H') ORDER BY batch_file, line_no) = 1
)
SELECT f.transaction_id, CAST(strftime(f.ts, '%Y%m%d%H') AS INTEGER) AS time_key_hour,
  dt.time_key AS time_key_exact
FROM facts f LEFT JOIN dt ON dt.full_timestamp = f.ts
