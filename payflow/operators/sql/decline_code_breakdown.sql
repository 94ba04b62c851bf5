-- uses: screened_rows
, d AS (SELECT response_code, count(*) AS rows, count(suspicion_reason) AS flagged
        FROM screened WHERE status = 'declined' GROUP BY response_code)
SELECT response_code, rows, flagged,
  CAST(round(CAST(rows AS DECIMAL(20,0)) * 100 / sum(rows) OVER (), 2) AS DECIMAL(5,2)) AS share_pct
FROM d
