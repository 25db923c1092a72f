SELECT source, placeholder, count(DISTINCT id) AS texts,
    count(DISTINCT @text(customer_id)) AS customers, min(id) AS first_id
FROM (
    SELECT *, unnest(regexp_extract_all(message_text, '\{[A-Za-z0-9_]+\}')) AS placeholder
    FROM (
        SELECT 'messages' AS source, message_id AS id, customer_id, message_text
        FROM latest_messages
        UNION ALL SELECT 'tts', tts_id, customer_id, message_text FROM tts_reminders
    )
)
GROUP BY source, placeholder
