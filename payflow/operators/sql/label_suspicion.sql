-- uses: screened_rows
SELECT batch_file, line_no, transaction_id, user_id, amount, suspicion_reason FROM screened
