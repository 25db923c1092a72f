SELECT source, id, @utc(updated_at) AS updated_at, has_blanks, is_mistyped
FROM (
    SELECT 'loans' AS source, loan_id AS id, updated_at,
        @blank(loan_id) OR @blank(borrower_id) OR @blank(principal_amount) AS has_blanks,
        @number(principal_amount) IS NULL AS is_mistyped
    FROM loans_raw
    UNION ALL
    SELECT 'payments', payment_id, updated_at,
        @blank(payment_id) OR @blank(loan_id) OR @blank(amount) OR @blank(payment_date), false
    FROM payments_raw
    UNION ALL
    SELECT 'calls', call_id, updated_at,
        @blank(call_id) OR @blank(loan_id) OR @blank(agent_id) OR @blank(call_start_time), false
    FROM calls_raw
    UNION ALL
    SELECT 'messages', message_id, updated_at,
        @blank(message_id) OR @blank(customer_id) OR @blank(channel) OR @blank(sent_time), false
    FROM messages_raw
    UNION ALL
    SELECT 'crm', crm_id, updated_at,
        @blank(crm_id) OR @blank(customer_id) OR @blank(interaction_type), false
    FROM crm_interactions
)
