SELECT *,
    CASE WHEN amount_paid > 0 AND amount_paid >= emi_amount THEN 'kept'
         WHEN promise_date + 7 > DATE '2025-06-30' THEN 'open'
         WHEN amount_paid > 0 THEN 'partial' ELSE 'broken' END AS outcome
FROM (
    SELECT crm_id, i.loan_id, promise_date, coalesce(l.emi_amount, 0) AS emi_amount,
        coalesce(sum(amount), 0)::DECIMAL(25,2) AS amount_paid
    FROM (SELECT *, @utc(interaction_date)::DATE AS promise_date FROM crm_interactions) i
    LEFT JOIN silver_loans l ON l.loan_id = i.loan_id
    LEFT JOIN silver_payments p ON p.loan_id = i.loan_id AND payment_status = 'SUCCESS'
        AND payment_date BETWEEN promise_date AND promise_date + 7
    WHERE @code(interaction_type) = 'PROMISE_TO_PAY' AND promise_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
