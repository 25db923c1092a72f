SELECT table_name, column_name, missing_id, count(*) AS orphan_rows, min(id) AS first_row_id
FROM (
    SELECT 'calls_raw' AS table_name, 'loan_id' AS column_name, loan_id AS missing_id, call_id AS id
    FROM latest_calls ANTI JOIN loans_raw USING (loan_id)
    UNION ALL SELECT 'payments_raw', 'loan_id', loan_id, payment_id
    FROM latest_payments ANTI JOIN loans_raw USING (loan_id)
    UNION ALL SELECT 'crm_interactions', 'loan_id', loan_id, crm_id
    FROM crm_interactions ANTI JOIN loans_raw USING (loan_id)
    UNION ALL SELECT 'calls_raw', 'agent_id', agent_id, call_id
    FROM latest_calls ANTI JOIN agents USING (agent_id)
    UNION ALL SELECT 'loans_raw', 'borrower_id', borrower_id, loan_id
    FROM latest_loans ANTI JOIN crm_raw ON customer_id = borrower_id
    UNION ALL SELECT 'messages_raw', 'customer_id', customer_id, message_id
    FROM latest_messages ANTI JOIN crm_raw USING (customer_id)
    UNION ALL SELECT 'tts_reminders', 'customer_id', customer_id, tts_id
    FROM tts_reminders ANTI JOIN crm_raw USING (customer_id)
)
WHERE NOT @blank(missing_id)
GROUP BY 1, 2, 3
