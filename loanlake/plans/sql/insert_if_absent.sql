SELECT customer_id, name, risk_category, false AS inserted FROM latest_customers
UNION ALL
SELECT customer_id, NULL, NULL, true
FROM (
    SELECT customer_id FROM payments_raw UNION SELECT customer_id FROM calls_raw
    UNION SELECT customer_id FROM messages_raw UNION SELECT customer_id FROM tts_reminders
)
ANTI JOIN crm_raw USING (customer_id)
WHERE NOT @blank(customer_id)
