SELECT
    coalesce(id, message_id) AS message_id,
    @landed(customer_id) AS customer_id,
    @landed(channel) AS channel,
    @landed(message_text) AS message_text,
    @landed(sent_time) AS sent_time,
    @landed(delivered_time) AS delivered_time,
    @landed(read_time) AS read_time,
    @landed(status) AS status,
    @landed(delivery_status) AS delivery_status,
    coalesce(last_file, source_file) AS source_file,
    coalesce(last_at, @utc(updated_at)) AS updated_at
FROM latest_messages
FULL JOIN (SELECT * FROM landed_changes WHERE source = 'messages') ON id = message_id
