SELECT payment_id, transaction_id, first_value(payment_id) OVER booked AS original_payment_id,
    p.loan_id, p.payment_date, p.amount,
    p.loan_id IS NOT DISTINCT FROM first_value(p.loan_id) OVER booked
        AND p.payment_date IS NOT DISTINCT FROM first_value(p.payment_date) OVER booked
        AND p.amount = first_value(p.amount) OVER booked AS same_details
FROM silver_payments p JOIN latest_payments USING (payment_id)
WHERE payment_status = 'SUCCESS' AND NOT @blank(transaction_id)
WINDOW booked AS (PARTITION BY transaction_id ORDER BY p.payment_date NULLS LAST, payment_id)
QUALIFY payment_id <> original_payment_id
