SELECT * FROM messages_raw
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY etl_loaded_at DESC) = 1
