WITH m AS (
  SELECT merchant_id, company_size, merchant_status, average_ticket,
    CASE company_size WHEN 'large' THEN commission_rate BETWEEN 1.5 AND 2.5
      WHEN 'medium' THEN commission_rate BETWEEN 2.5 AND 3.5
      WHEN 'small' THEN commission_rate BETWEEN 3.5 AND 5.0
      WHEN 'micro' THEN commission_rate BETWEEN 3.5 AND 5.0 END AS commission_ok,
    CAST(CASE WHEN monthly_transactions = 0 THEN 0 ELSE
      round(TRY_CAST(monthly_volume AS DECIMAL(38,10)) / monthly_transactions, 2) END
      AS DECIMAL(22,2)) AS implied_ticket
  FROM merchants
)
SELECT merchant_id, company_size, merchant_status, commission_ok, implied_ticket,
  CASE WHEN merchant_status = 'active' THEN
    abs(TRY_CAST(average_ticket AS DECIMAL(38,10)) - implied_ticket) <= 0.01 END AS ticket_ok
FROM m
