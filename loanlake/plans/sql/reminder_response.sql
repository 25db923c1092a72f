SELECT date_trunc('month', sent_on)::DATE AS report_month,
    coalesce(@code(language), 'UNKNOWN') AS reminder_language,
    coalesce(@code(status), 'UNKNOWN') AS reminder_status,
    count(*) AS reminders, count(*) FILTER (is_followed) AS followed_by_payment,
    100 * followed_by_payment / reminders AS response_pct
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM silver_payments p
        WHERE p.customer_id = r.customer_id AND payment_status = 'SUCCESS'
            AND payment_date BETWEEN sent_on AND sent_on + 3
    ) AS is_followed
    FROM (SELECT *, @time(delivery_time)::DATE AS sent_on FROM tts_reminders) r
    WHERE sent_on IS NOT NULL AND NOT @blank(customer_id)
)
GROUP BY 1, 2, 3
