WITH settled AS (
    SELECT *, payment_status = 'SUCCESS' AS is_paid,
        count(*) FILTER (payment_status = 'SUCCESS')
            OVER (PARTITION BY loan_id ORDER BY payment_date, payment_id) AS successes
    FROM silver_payments
    WHERE loan_id IS NOT NULL AND payment_date IS NOT NULL AND payment_status <> 'PENDING'
)
SELECT m.loan_id, first(m.payment_id ORDER BY m.payment_date, m.payment_id) AS first_payment_id,
    min(m.payment_date) AS first_date, max(m.payment_date) AS last_date, count(*) AS attempts,
    count(*) FILTER (m.bounce_flag) AS bounced, sum(m.amount)::DECIMAL(25,2) AS amount_missed,
    any_value(cure.payment_date) AS cured_on
FROM settled m
LEFT JOIN settled cure
    ON cure.is_paid AND cure.loan_id = m.loan_id AND cure.successes = m.successes + 1
WHERE NOT m.is_paid
GROUP BY m.loan_id, m.successes
HAVING count(*) >= 2
