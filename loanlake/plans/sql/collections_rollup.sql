SELECT (3 - bit_count(grouping(lender, paid_month, method)))::INTEGER AS detail_level,
    lender AS lender_id, paid_month AS payment_month, method AS payment_method,
    count(*) AS payments,
    coalesce(sum(amount) FILTER (is_paid), 0)::DECIMAL(25,2) AS amount_collected,
    count(DISTINCT loan_id) FILTER (is_paid) AS paying_loans,
    count(*) FILTER (is_paid AND partial_pay_flag) AS partial_payments,
    100 * count(*) FILTER (bounce_flag) / count(*) AS bounce_pct
FROM (
    SELECT p.*, payment_status = 'SUCCESS' AS is_paid, coalesce(lender_id, 'unknown') AS lender,
        coalesce(strftime(p.payment_date, '%Y-%m'), 'unknown') AS paid_month,
        coalesce(@code(payment_method), 'unknown') AS method
    FROM silver_payments p
    JOIN latest_payments USING (payment_id)
    LEFT JOIN silver_loans l ON l.loan_id = p.loan_id
)
GROUP BY ROLLUP (lender, paid_month, method)
HAVING count(*) > 0
