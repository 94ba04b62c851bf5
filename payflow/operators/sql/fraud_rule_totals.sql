-- uses: screened_rows
, outcomes(outcome, reason) AS (VALUES
  ('R1', 'Monto inusualmente alto'), ('R2', 'Múltiples intentos fallidos'),
  ('R3', 'Declinada por violación de seguridad'), ('R4', 'Internacional de alto valor'),
  ('R5', 'Patrón anómalo (alta frecuencia de usuario)'), ('normal', NULL))
SELECT o.outcome, o.reason AS suspicion_reason, count(s.outcome) AS rows,
  CAST(coalesce(sum(CAST(s.amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS amount_total
FROM outcomes o LEFT JOIN screened s ON s.outcome = o.outcome
GROUP BY o.outcome, o.reason
