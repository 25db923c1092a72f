SELECT call_id, c.loan_id, call_start_time::DATE AS call_date, count(payment_id) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(25,2) AS amount_paid, min(payment_date) AS first_payment_date
FROM silver_calls c
LEFT JOIN silver_payments p ON p.loan_id = c.loan_id AND payment_status = 'SUCCESS'
    AND payment_date BETWEEN call_start_time::DATE AND call_start_time::DATE + 3
WHERE call_success_flag AND c.loan_id IS NOT NULL AND call_start_time IS NOT NULL
GROUP BY 1, 2, 3
