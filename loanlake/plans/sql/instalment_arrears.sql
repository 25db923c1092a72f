-- A loan from 2010 has had fewer than 200 instalments fall due.
SELECT loan_id, k::INTEGER AS instalment_no,
    (disbursement_date + to_months(k::INTEGER))::DATE AS instalment_date,
    least(k * emi_amount - total_paid, emi_amount)::DECIMAL(15,2) AS unpaid_amount,
    (DATE '2025-06-30' - instalment_date)::INTEGER AS days_late
FROM silver_loans JOIN range(1, 200) AS numbers(k) ON k <= tenure_months
WHERE loan_status IS DISTINCT FROM 'CLOSED' AND emi_amount > 0
    AND disbursement_date >= DATE '2010-01-01'
    AND instalment_date <= DATE '2025-06-30' AND k * emi_amount > total_paid
