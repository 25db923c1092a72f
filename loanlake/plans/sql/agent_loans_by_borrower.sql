SELECT coalesce(c.agent_id, 'unassigned') AS agent_id, l.loan_id,
    coalesce(borrower_id, '') AS borrower_name, dpd_days, overdue_amount, loan_aging_bucket,
    coalesce(call_start_time, TIMESTAMP '1970-01-01') AS last_call_at,
    coalesce(call_status, '') AS last_call_status,
    coalesce(call_duration_sec, 0) AS last_call_duration,
    coalesce(loan_status = 'ACTIVE', false) AND last_call_at < TIMESTAMP '2025-06-29 23:59:59'
        AS followup_due,
    count(*) FILTER (call_start_time::DATE = DATE '2025-06-30') OVER pair AS calls_today
FROM silver_loans l LEFT JOIN silver_calls c ON c.customer_id = l.borrower_id
WINDOW pair AS (PARTITION BY l.loan_id, coalesce(c.agent_id, 'unassigned'))
QUALIFY row_number() OVER (pair ORDER BY call_start_time DESC NULLS LAST, call_id DESC) = 1
