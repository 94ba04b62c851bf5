-- uses: screened_rows
SELECT r1, r2, r3, r4, r5, count(*) AS rows,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS amount_total
FROM flags GROUP BY r1, r2, r3, r4, r5
