-- uses: screened_rows
, s AS (
  SELECT user_id, count(*) AS n, avg(amount) AS user_mean, stddev_pop(amount) AS user_std
  FROM cleaned WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id
)
SELECT c.batch_file, c.line_no, c.user_id, c.amount, s.user_mean, s.user_std,
  (c.amount - s.user_mean) / s.user_std AS z
FROM cleaned c JOIN s ON s.user_id = c.user_id
WHERE c.amount IS NOT NULL AND s.n >= 10 AND s.user_std > 0
  AND abs((c.amount - s.user_mean) / s.user_std) > 4
