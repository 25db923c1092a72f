SELECT cells['message_id'] AS message_id, cells['customer_id'] AS customer_id,
    cells['channel'] AS channel, cells['message_text'] AS message_text,
    cells['sent_time'] AS sent_time, cells['delivered_time'] AS delivered_time,
    cells['read_time'] AS read_time, cells['status'] AS status,
    cells['delivery_status'] AS delivery_status, file_name AS source_file,
    TIMESTAMP '2025-06-30 23:59:59' AS ingested_at
FROM file_rows
WHERE source = 'messages'
