SELECT payment_id, etl_loaded_at AS reversed_at, payment_status AS new_status,
    lag(etl_loaded_at) OVER history AS succeeded_at, lag(loan_id) OVER history AS loan_id,
    lag(amount) OVER history AS amount
FROM payment_versions
WINDOW history AS (PARTITION BY payment_id ORDER BY etl_loaded_at)
QUALIFY payment_status IN ('FAILED', 'BOUNCED') AND lag(payment_status) OVER history = 'SUCCESS'
