SELECT borrower_id, @text(name) AS name, @code(risk_category) AS risk_category, loans,
    overdue_amount, max_dpd_days, any_npa, coalesce(paid, 0)::DECIMAL(25,2) AS amount_paid,
    last_payment_date, coalesce(called, 0) AS calls, last_call_at,
    (SELECT count(*) FROM crm_interactions JOIN silver_loans l USING (loan_id)
     WHERE l.borrower_id = b.borrower_id) AS interactions,
    (SELECT count(*) FROM silver_messages m WHERE m.customer_id = b.borrower_id) AS messages,
    (SELECT count(*) FROM tts_reminders t WHERE t.customer_id = b.borrower_id) AS reminders
FROM (
    SELECT borrower_id, count(*) AS loans, sum(overdue_amount)::DECIMAL(25,2) AS overdue_amount,
        max(dpd_days) AS max_dpd_days, bool_or(npa_flag) AS any_npa
    FROM silver_loans WHERE borrower_id IS NOT NULL GROUP BY borrower_id
) b
LEFT JOIN (
    SELECT borrower_id, sum(amount) AS paid, max(payment_date) AS last_payment_date
    FROM silver_payments JOIN silver_loans USING (loan_id)
    WHERE payment_status = 'SUCCESS' GROUP BY borrower_id
) USING (borrower_id)
LEFT JOIN (
    SELECT borrower_id, count(*) AS called, max(call_start_time) AS last_call_at
    FROM silver_calls JOIN silver_loans USING (loan_id) GROUP BY borrower_id
) USING (borrower_id)
LEFT JOIN latest_customers c ON c.customer_id = b.borrower_id
