SELECT 'call' AS channel, customer_id, call_start_time AS made_at,
    call_direction = 'OUTBOUND' AS is_outgoing
FROM silver_calls
UNION ALL SELECT 'message', customer_id, sent_time, true FROM silver_messages
UNION ALL SELECT 'tts', @text(customer_id), @time(delivery_time), true FROM tts_reminders
