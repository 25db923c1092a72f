SELECT table_name, id, @utc(updated_at) AS updated_at, @utc(etl_loaded_at) AS etl_loaded_at
FROM (
    SELECT 'loans_raw' AS table_name, loan_id AS id, updated_at, etl_loaded_at FROM loans_raw
    UNION ALL SELECT 'payments_raw', payment_id, updated_at, etl_loaded_at FROM payments_raw
    UNION ALL SELECT 'calls_raw', call_id, updated_at, etl_loaded_at FROM calls_raw
    UNION ALL SELECT 'messages_raw', message_id, updated_at, etl_loaded_at FROM messages_raw
    UNION ALL SELECT 'crm_raw', customer_id, updated_at, etl_loaded_at FROM crm_raw
)
