-- uses: screened_rows
, firsts AS (
  SELECT user_id, country, device_type, batch_file FROM normal WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_file, line_no) = 1
),
target AS (
  SELECT user_id, country, device_type FROM normal
  WHERE user_id IS NOT NULL AND batch_file < 'transactions_20260815'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_file, line_no) = 1
)
SELECT user_id, country, device_type, 'existing' AS origin FROM target
UNION ALL
SELECT user_id, country, device_type, 'inserted' FROM firsts
WHERE user_id NOT IN (SELECT user_id FROM target)
