SELECT payment_id, p.loan_id, customer_id, amount, coalesce(l.emi_amount, 0) AS emi_amount,
    payment_date, payment_status, payment_status = 'BOUNCED' AS bounce_flag,
    coalesce(l.emi_amount > 0 AND l.emi_amount > amount, false) AS partial_pay_flag,
    CASE WHEN l.emi_amount > 0 THEN 100 * amount::DOUBLE / l.emi_amount::DOUBLE ELSE 0 END
        AS collection_efficiency,
    p.etl_loaded_at
FROM payment_versions p LEFT JOIN silver_loans l ON l.loan_id = p.loan_id
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY p.etl_loaded_at DESC) = 1
