SELECT message_id, @text(customer_id) AS customer_id, @code(channel) AS channel, sent AS sent_time,
    coalesce(@code(delivery_status), @code(status), 'UNKNOWN') AS delivery_status,
    @text(message_text) AS message_body, hour(sent)::INTEGER AS sent_hour,
    hour(sent) BETWEEN 8 AND 19 AS within_business_hours, @utc(etl_loaded_at) AS etl_loaded_at
FROM (SELECT *, @time(sent_time) AS sent FROM latest_messages)
