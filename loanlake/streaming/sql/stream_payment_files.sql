SELECT @date(supplied['payment_date']) AS payment_date,
    CASE WHEN reported IN ('SUCCESS', 'SUCCEEDED', 'OK', 'PAID') THEN 'SUCCESS'
         WHEN reported IN ('FAILED', 'FAIL', 'ERROR') THEN 'FAILED'
         WHEN reported IN ('BOUNCE', 'BOUNCED', 'RETURN', 'NSF') THEN 'BOUNCED'
         ELSE 'PENDING' END AS payment_status,
    count(*) AS payments, sum(@money(supplied['amount']))::DECIMAL(25,2) AS total_amount
FROM (
    SELECT *, coalesce(@code(supplied['gateway_status']), @code(supplied['status'])) AS reported
    FROM landed_changes WHERE source = 'payments'
)
GROUP BY 1, 2
