-- uses: screened_rows
SELECT suspicion_reason, count(*) AS rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, suspicion_reason) AS INTEGER) AS rank
FROM screened WHERE suspicion_reason IS NOT NULL GROUP BY suspicion_reason
