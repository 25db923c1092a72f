SELECT file_id, source, file_name, @utc(arrived_at) AS arrived_at, header_line, id_column, required
FROM feed_files
JOIN (VALUES
    ('loans', 'loan_id', ['loan_id', 'borrower_id', 'principal_amount', 'disbursement_date']),
    ('payments', 'payment_id', ['payment_id', 'loan_id', 'amount', 'payment_date', 'status']),
    ('calls', 'call_id', ['call_id', 'loan_id', 'agent_id', 'call_start_time']),
    ('messages', 'message_id', ['message_id', 'customer_id', 'channel', 'sent_time', 'status']),
    ('crm', 'customer_id', ['customer_id', 'name', 'phone_number']),
    ('tts', 'tts_id', ['tts_id', 'customer_id', 'delivery_time', 'status'])
) AS feeds(source, id_column, required) USING (source)
