SELECT time_zone, channel, local_at::DATE AS contact_date, count(*) AS contacts,
    count(*) FILTER (hour(local_at) < 8) AS too_early,
    count(*) FILTER (hour(local_at) >= 20) AS too_late,
    count(DISTINCT customer_id) FILTER (hour(local_at) NOT BETWEEN 8 AND 19) AS customers_affected
FROM (
    SELECT *, 'UTC' AS time_zone, made_at AS local_at FROM contacts_made
    UNION ALL SELECT *, '+05:30', made_at + INTERVAL 330 MINUTE FROM contacts_made
)
WHERE is_outgoing
GROUP BY 1, 2, 3
