SELECT coalesce(channel, 'UNKNOWN') AS channel, sent_time::DATE AS sent_date, count(*) AS sent,
    count(*) FILTER (delivery_status IN ('DELIVERED', 'READ')) AS delivered,
    count(*) FILTER (delivery_status = 'READ') AS opened,
    count(*) FILTER (delivery_status = 'FAILED') AS failed,
    100 * delivered / sent AS delivery_pct,
    median(delay) FILTER (delay >= 0) AS median_delay_sec
FROM (
    SELECT s.*, (epoch_us(@time(delivered_time)) - epoch_us(s.sent_time)) / 1000000 AS delay
    FROM silver_messages s JOIN latest_messages USING (message_id)
)
GROUP BY 1, 2
