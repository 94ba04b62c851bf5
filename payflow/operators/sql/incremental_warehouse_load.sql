-- uses: screened_rows
, early_first AS (
  SELECT user_id, batch_file, line_no
  FROM normal WHERE user_id IS NOT NULL AND batch_file < 'transactions_20260815'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_file, line_no) = 1
),
early AS (
  SELECT row_number() OVER (ORDER BY batch_file, line_no) AS key_run1, user_id FROM early_first
),
firsts AS (
  SELECT user_id, country, device_type, batch_file, line_no FROM normal WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_file, line_no) = 1
),
late_first AS (
  SELECT * FROM firsts WHERE user_id NOT IN (SELECT user_id FROM early)
),
late AS (
  SELECT (SELECT coalesce(max(key_run1), 0) FROM early)
    + row_number() OVER (ORDER BY batch_file, line_no) AS key_run2, user_id
  FROM late_first
)
SELECT f.user_id, e.key_run1, coalesce(e.key_run1, l.key_run2) AS key_run2, f.country, f.device_type
FROM firsts f LEFT JOIN early e ON e.user_id = f.user_id LEFT JOIN late l ON l.user_id = f.user_id
