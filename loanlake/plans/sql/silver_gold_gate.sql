SELECT *, row_count > 0 AND blank_keys = 0 AND repeated_keys = 0 AS passed
FROM (
    SELECT 'silver_loans' AS table_name, count(*) AS row_count,
        count(*) FILTER (@blank(loan_id)) AS blank_keys,
        count(*) - count(DISTINCT loan_id) AS repeated_keys
    FROM silver_loans
    UNION ALL
    SELECT 'silver_payments', count(*), count(*) FILTER (@blank(payment_id)),
        count(*) - count(DISTINCT payment_id)
    FROM silver_payments
    UNION ALL
    SELECT 'silver_calls', count(*), count(*) FILTER (@blank(call_id)),
        count(*) - count(DISTINCT call_id)
    FROM silver_calls
    UNION ALL
    SELECT 'silver_messages', count(*), count(*) FILTER (@blank(message_id)),
        count(*) - count(DISTINCT message_id)
    FROM silver_messages
)
