SELECT coalesce(listed_agent, 'unassigned') AS agent_id, l.loan_id,
    coalesce(@text(m.name), borrower_id) AS borrower_name, dpd_days, overdue_amount,
    loan_aging_bucket, call_start_time AS last_call_at, call_status AS last_call_status,
    coalesce(call_duration_sec, 0) AS last_call_duration,
    coalesce(loan_status = 'ACTIVE', false)
        AND coalesce(call_start_time < TIMESTAMP '2025-06-29 23:59:59', true) AS followup_due,
    count(*) FILTER (call_date = DATE '2025-06-30') OVER pair AS calls_today
FROM silver_loans l
LEFT JOIN branch_calls c ON c.loan_id = l.loan_id
LEFT JOIN latest_customers m ON m.customer_id = l.borrower_id
WINDOW pair AS (PARTITION BY l.loan_id, coalesce(listed_agent, 'unassigned'))
QUALIFY row_number() OVER (pair ORDER BY call_start_time DESC NULLS LAST, call_id DESC) = 1
