-- uses: screened_rows star_tables
, refused AS (
  SELECT batch_file, line_no FROM normal
  WHERE transaction_id IS NULL OR amount IS NULL
    OR coalesce(abs(TRY_CAST(amount AS DECIMAL(22,2))) >= 100000000, true)
    OR length(transaction_id) > 50 OR length(status) > 50 OR length(response_code) > 10 OR length(response_message) > 255
),
landed AS (SELECT batch_file, count(*) AS landed FROM raw_transactions GROUP BY batch_file),
lines_found AS (
  SELECT c.batch_file, count(*) AS kept, count(*) FILTER (WHERE c.bad_ts) AS rejected,
    count(s.suspicion_reason) AS suspicious, count(r.line_no) AS load_rejected, count(f.line_no) AS loaded
  FROM checked c
  LEFT JOIN screened s ON s.batch_file = c.batch_file AND s.line_no = c.line_no
  LEFT JOIN refused r ON r.batch_file = c.batch_file AND r.line_no = c.line_no
  LEFT JOIN f_rows f ON f.batch_file = c.batch_file AND f.line_no = c.line_no
  GROUP BY c.batch_file
)
SELECT batch_file, landed, landed - kept AS repeated, rejected, suspicious, load_rejected, loaded,
  kept - rejected - suspicious - load_rejected - loaded AS already_loaded, 0 AS missing
FROM landed JOIN lines_found USING (batch_file)
