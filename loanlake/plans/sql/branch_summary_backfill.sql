WITH calls AS (
    SELECT c.*, loan_status, l.loan_id AS known_loan
    FROM branch_calls c LEFT JOIN silver_loans l ON l.loan_id = c.loan_id
), days AS (
    SELECT range::DATE AS report_date
    FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY)
), credited AS (
    SELECT branch_id, payment_date AS report_date, sum(amount) AS paid
    FROM (SELECT branch_id, known_loan, min(call_date) AS first_call FROM calls GROUP BY 1, 2)
    JOIN silver_payments ON loan_id = known_loan AND payment_date >= first_call
    GROUP BY 1, 2
)
SELECT branch_id, report_date,
    count(DISTINCT listed_agent) FILTER (call_date = report_date) AS agents_active,
    count(*) FILTER (call_date = report_date) AS total_calls_made,
    count(*) FILTER (call_date = report_date AND call_success_flag) AS calls_successful,
    coalesce(any_value(paid), 0)::DECIMAL(25,2) AS collection_amount,
    count(*) FILTER (call_date <= report_date - 2 AND loan_status = 'ACTIVE') AS followups_pending
FROM calls JOIN days ON call_date <= report_date
LEFT JOIN credited USING (branch_id, report_date)
GROUP BY branch_id, report_date
