-- uses: screened_rows
, own AS (
  SELECT batch_file, line_no, list_filter([
    CASE WHEN r1 THEN 'Monto inusualmente alto' END,
    CASE WHEN r2 THEN 'Múltiples intentos fallidos' END,
    CASE WHEN r3 THEN 'Declinada por violación de seguridad' END,
    CASE WHEN NOT three_ds_verified AND amount > 500 THEN 'Monto alto sin 3-D Secure' END,
    CASE WHEN r4 THEN 'Internacional de alto valor' END,
    CASE WHEN r5 THEN 'Patrón anómalo (alta frecuencia de usuario)' END], lambda reason: reason IS NOT NULL) AS fired_reasons
  FROM flags
)
SELECT *, fired_reasons[-1] AS suspicion_reason FROM own
