SELECT payment_id, rows_appended, is_new, loan_id, amount, payment_date, payment_status,
    partial_pay_flag, cursor_after
FROM silver_payments JOIN changed_ids ON source = 'payments' AND id = payment_id
WHERE rows_appended > 0
