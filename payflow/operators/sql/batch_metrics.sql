-- uses: screened_rows
, loaded AS (SELECT batch_file, count(*) AS loaded FROM raw_transactions GROUP BY batch_file),
k AS (SELECT batch_file, count(*) AS deduplicated, count(*) FILTER (WHERE bad_ts) AS rejected
      FROM checked GROUP BY batch_file),
s AS (SELECT batch_file, count(*) AS cleaned, count(suspicion_reason) AS suspicious
      FROM screened GROUP BY batch_file)
SELECT l.batch_file, l.loaded, coalesce(k.deduplicated, 0) AS deduplicated,
  coalesce(k.rejected, 0) AS rejected, coalesce(s.cleaned, 0) AS cleaned,
  coalesce(s.suspicious, 0) AS suspicious,
  coalesce(s.cleaned, 0) - coalesce(s.suspicious, 0) AS normal
FROM loaded l LEFT JOIN k USING (batch_file) LEFT JOIN s USING (batch_file)
