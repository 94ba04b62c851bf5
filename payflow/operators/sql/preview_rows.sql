-- uses: screened_rows
, r AS (SELECT 'raw' AS stage, batch_file, line_no, transaction_id FROM raw_transactions
        ORDER BY batch_file, line_no LIMIT 5),
c AS (SELECT 'clean' AS stage, batch_file, line_no, transaction_id FROM cleaned
      ORDER BY batch_file, line_no LIMIT 5),
s AS (SELECT 'suspicious' AS stage, batch_file, line_no, transaction_id FROM screened
      WHERE suspicion_reason IS NOT NULL ORDER BY batch_file, line_no LIMIT 5),
u AS (SELECT * FROM r UNION ALL SELECT * FROM c UNION ALL SELECT * FROM s)
SELECT stage, CAST(row_number() OVER (PARTITION BY stage ORDER BY batch_file, line_no) AS INTEGER)
  AS position, batch_file, line_no, transaction_id
FROM u
