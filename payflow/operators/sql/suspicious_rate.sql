-- uses: screened_rows
SELECT count(*) AS total, count(suspicion_reason) AS flagged,
  CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(suspicion_reason) AS DECIMAL(20,0)) * 100
    / count(*), 2) AS DECIMAL(5,2)) END AS pct
FROM screened
