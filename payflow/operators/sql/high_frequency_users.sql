-- uses: screened_rows
SELECT batch_file, user_id, count(*) AS rows FROM cleaned WHERE user_id IS NOT NULL
GROUP BY batch_file, user_id HAVING count(*) > 5
