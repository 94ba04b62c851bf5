-- uses: screened_rows
, l AS (SELECT transaction_id, batch_file, line_no, amount FROM lines
        WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(DISTINCT batch_file) AS batches, count(*) AS lines,
  min(batch_file) AS first_batch_file, max(batch_file) AS last_batch_file,
  count(DISTINCT CASE WHEN NOT isnan(amount) THEN amount END) AS distinct_amounts
FROM l GROUP BY transaction_id HAVING count(DISTINCT batch_file) >= 2
