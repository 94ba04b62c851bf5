-- uses: screened_rows
SELECT transaction_id, user_id, merchant_id, amount, currency, status, ts AS "timestamp",
  payment_method, payment_provider, country, response_code, response_message, fee_percentage,
  transaction_fee, net_amount, device_type, ip_address, user_agent, attempt_number,
  processing_time_ms, three_ds_verified, installments, category, is_international,
  settlement_date, batch_file, line_no
FROM cleaned
