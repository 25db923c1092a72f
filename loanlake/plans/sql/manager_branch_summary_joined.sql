SELECT branch_id, DATE '2025-06-30' AS report_date,
    count(DISTINCT listed_agent) FILTER (is_today) AS agents_active_today,
    count(*) FILTER (is_today) AS total_calls_made,
    count(*) FILTER (is_today AND call_success_flag) AS calls_successful,
    coalesce(sum(amount) FILTER (payment_date = DATE '2025-06-30'), 0) AS collection_today,
    0::DECIMAL(38,2) AS collection_target, 0::DOUBLE AS target_achievement_pct,
    avg(call_duration_sec) FILTER (is_today) AS avg_call_duration,
    count(*) FILTER (call_date < DATE '2025-06-29' AND loan_status = 'ACTIVE') AS followups_pending
FROM (SELECT *, call_date = DATE '2025-06-30' AS is_today FROM branch_calls) c
LEFT JOIN silver_loans l ON l.loan_id = c.loan_id
LEFT JOIN silver_payments p ON p.loan_id = l.loan_id
GROUP BY branch_id
