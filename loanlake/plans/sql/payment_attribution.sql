SELECT payment_id, p.loan_id, payment_date, amount, call_id, agent_id,
    (payment_date - call_start_time::DATE)::INTEGER AS days_after_call
FROM silver_payments p
LEFT JOIN silver_calls c ON c.loan_id = p.loan_id AND call_success_flag AND agent_id IS NOT NULL
    AND call_start_time::DATE BETWEEN payment_date - 7 AND payment_date
WHERE payment_status = 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY call_start_time DESC, call_id DESC) = 1
