SELECT
    coalesce(id, tts_id) AS tts_id,
    @landed(customer_id) AS customer_id,
    @landed(message_text) AS message_text,
    @landed(language) AS language,
    @landed(delivery_time) AS delivery_time,
    @landed(status) AS status,
    coalesce(last_file, source_file) AS source_file,
    coalesce(last_at, @utc(updated_at)) AS updated_at
FROM tts_reminders
FULL JOIN (SELECT * FROM landed_changes WHERE source = 'tts') ON id = tts_id
