-- Kept lines per batch, cleaned values, timestamp quarantine and the winning fraud reason.
lines AS (
  SELECT * FROM raw_transactions
  QUALIFY row_number() OVER (PARTITION BY batch_file, line_no) = 1
),
kept AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY batch_file, transaction_id ORDER BY line_no) = 1
),
parsed AS (
  SELECT
    transaction_id, user_id, merchant_id,
    CASE WHEN isnan(amount) THEN NULL ELSE abs(amount) END AS amount,
    upper(currency) AS currency,
    lower(status) AS status,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts,
    lower(payment_method) AS payment_method,
    payment_provider,
    upper(country) AS country,
    response_code, response_message, fee_percentage, transaction_fee, net_amount,
    lower(device_type) AS device_type,
    coalesce(ip_address, 'Unknown') AS ip_address,
    user_agent, attempt_number, processing_time_ms,
    CASE WHEN lower(trim(three_ds_verified)) IN ('true', '1') THEN true ELSE false END
      AS three_ds_verified,
    installments,
    lower(category) AS category,
    CASE WHEN lower(trim(is_international)) IN ('false', '0') THEN false ELSE true END
      AS is_international,
    CASE WHEN regexp_full_match(settlement_date, '\d{4}-\d{2}-\d{2}')
         THEN TRY_CAST(settlement_date AS DATE) END AS settlement_date,
    batch_file, line_no,
    "timestamp" AS ts_text
  FROM kept
),
checked AS (
  SELECT *, coalesce(trim(ts_text) <> '' AND ts IS NULL, false) AS bad_ts FROM parsed
),
cleaned AS (
  SELECT * EXCLUDE (ts_text, bad_ts) FROM checked WHERE NOT bad_ts
),
flags AS (
  SELECT *,
    coalesce(amount > 1000, false) AS r1,
    coalesce(attempt_number > 3, false) AS r2,
    coalesce(status = 'declined' AND (contains(lower(response_message), 'security')
      OR contains(lower(response_message), 'fraud') OR contains(lower(response_message), 'stolen')
      OR contains(lower(response_message), 'lost card')), false) AS r3,
    coalesce(is_international AND amount > 1000, false) AS r4,
    count(user_id) OVER (PARTITION BY batch_file, user_id) > 5 AS r5
  FROM cleaned
),
screened AS (
  SELECT * EXCLUDE (r1, r2, r3, r4, r5),
    CASE WHEN r5 THEN 'R5' WHEN r4 THEN 'R4' WHEN r3 THEN 'R3' WHEN r2 THEN 'R2'
         WHEN r1 THEN 'R1' ELSE 'normal' END AS outcome,
    CASE WHEN r5 THEN 'Patrón anómalo (alta frecuencia de usuario)'
         WHEN r4 THEN 'Internacional de alto valor'
         WHEN r3 THEN 'Declinada por violación de seguridad'
         WHEN r2 THEN 'Múltiples intentos fallidos'
         WHEN r1 THEN 'Monto inusualmente alto' END AS suspicion_reason
  FROM flags
),
normal AS (
  SELECT * EXCLUDE (outcome, suspicion_reason) FROM screened WHERE suspicion_reason IS NULL
)
