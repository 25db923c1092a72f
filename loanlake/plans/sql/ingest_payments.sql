SELECT
    coalesce(id, payment_id) AS payment_id,
    @landed(customer_id) AS customer_id,
    @landed(loan_id) AS loan_id,
    @landed(amount) AS amount,
    @landed(payment_date) AS payment_date,
    @landed(payment_method) AS payment_method,
    @landed(transaction_id) AS transaction_id,
    @landed(status) AS status,
    @landed(gateway_status) AS gateway_status,
    coalesce(last_file, source_file) AS source_file,
    coalesce(last_at, @utc(updated_at)) AS updated_at
FROM latest_payments
FULL JOIN (SELECT * FROM landed_changes WHERE source = 'payments') ON id = payment_id
