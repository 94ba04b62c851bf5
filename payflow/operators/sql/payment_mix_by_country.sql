-- uses: screened_rows
, c AS (SELECT country, payment_method, count(*) AS rows FROM cleaned
        GROUP BY country, payment_method)
SELECT country, payment_method, rows,
  CAST(round(CAST(rows AS DECIMAL(20,0)) * 100 / sum(rows) OVER (PARTITION BY country), 2)
    AS DECIMAL(5,2)) AS share_pct
FROM c
