-- uses: screened_rows
SELECT CAST(ts AS DATE) AS event_date, count(*) AS rows, count(suspicion_reason) AS flagged,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(22,2))) FILTER (WHERE suspicion_reason IS NOT NULL), 0)
    AS DECIMAL(22,2)) AS flagged_amount,
  CAST(round(CAST(count(suspicion_reason) AS DECIMAL(20,0)) * 100 / count(*), 2) AS DECIMAL(5,2))
    AS flagged_pct
FROM screened WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
