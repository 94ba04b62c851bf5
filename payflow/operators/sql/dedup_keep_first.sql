-- uses: screened_rows
, grouped AS (
  SELECT batch_file, transaction_id, count(*) AS copies, min(line_no) AS line_no
  FROM lines GROUP BY batch_file, transaction_id
)
SELECT g.batch_file, g.line_no, g.transaction_id, l.amount, g.copies
FROM grouped g JOIN lines l ON l.batch_file = g.batch_file AND l.line_no = g.line_no
