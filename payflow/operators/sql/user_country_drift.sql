-- uses: screened_rows
, firsts AS (
  SELECT user_id, trim(country) AS first_country FROM normal WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_file, line_no) = 1
)
SELECT n.user_id, f.first_country, trim(n.country) AS country, count(*) AS rows,
  min(n.batch_file) AS first_batch_file
FROM normal n JOIN firsts f ON f.user_id = n.user_id
WHERE trim(n.country) <> f.first_country AND upper(trim(n.country)) <> 'UNKNOWN'
  AND upper(f.first_country) <> 'UNKNOWN'
GROUP BY n.user_id, f.first_country, trim(n.country)
