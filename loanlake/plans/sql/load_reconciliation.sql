SELECT source, file_name, logged_rows, coalesce(times, 0) AS times_logged,
    coalesce(ids, 0) AS stored_ids,
    CASE WHEN times IS NULL THEN 'unlogged' WHEN stored_ids = logged_rows THEN 'match'
         WHEN stored_ids < logged_rows THEN 'short' ELSE 'excess' END AS verdict
FROM (
    SELECT source, file_name, last(row_count ORDER BY logged_at, log_id) AS logged_rows,
        count(*) AS times
    FROM ingestion_log
    WHERE @code(status) IS DISTINCT FROM 'FAILED'
        AND source IN ('loans', 'payments', 'calls', 'messages', 'crm', 'tts')
    GROUP BY 1, 2
)
FULL JOIN (
    SELECT source, file_name, count(DISTINCT id) AS ids
    FROM (
        SELECT 'loans' AS source, source_file AS file_name, loan_id AS id FROM loans_raw
        UNION ALL SELECT 'payments', source_file, payment_id FROM payments_raw
        UNION ALL SELECT 'calls', source_file, call_id FROM calls_raw
        UNION ALL SELECT 'messages', source_file, message_id FROM messages_raw
        UNION ALL SELECT 'crm', source_file, customer_id FROM crm_raw
        UNION ALL SELECT 'tts', source_file, tts_id FROM tts_reminders
    )
    GROUP BY 1, 2
) USING (source, file_name)
