-- uses: screened_rows
, b AS (SELECT batch_file, count(*) AS rows_before FROM raw_transactions GROUP BY batch_file),
a AS (SELECT batch_file, count(*) AS rows_after FROM kept GROUP BY batch_file)
SELECT b.batch_file, b.rows_before, coalesce(a.rows_after, 0) AS rows_after,
  b.rows_before - coalesce(a.rows_after, 0) AS removed
FROM b LEFT JOIN a USING (batch_file)
