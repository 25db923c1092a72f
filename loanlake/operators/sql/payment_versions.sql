SELECT DISTINCT
    payment_id,
    @text(loan_id) AS loan_id,
    @text(customer_id) AS customer_id,
    coalesce(@money(amount), 0) AS amount,
    @date(payment_date) AS payment_date,
    CASE WHEN reported IN ('SUCCESS', 'SUCCEEDED', 'OK', 'PAID') THEN 'SUCCESS'
         WHEN reported IN ('FAILED', 'FAIL', 'ERROR') THEN 'FAILED'
         WHEN reported IN ('BOUNCE', 'BOUNCED', 'RETURN', 'NSF') THEN 'BOUNCED'
         ELSE 'PENDING' END AS payment_status,
    @utc(etl_loaded_at) AS etl_loaded_at
FROM (SELECT *, coalesce(@code(gateway_status), @code(status)) AS reported FROM payments_raw)
