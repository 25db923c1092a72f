SELECT branch_id, DATE '2025-06-30' AS report_date,
    count(DISTINCT listed_agent) FILTER (is_today) AS agents_active_today,
    count(*) FILTER (is_today) AS total_calls_made,
    count(*) FILTER (is_today AND call_success_flag) AS calls_successful,
    coalesce(any_value(paid), 0)::DECIMAL(25,2) AS collection_today,
    0::DECIMAL(25,2) AS collection_target, 0::DOUBLE AS target_achievement_pct,
    avg(call_duration_sec) FILTER (is_today) AS avg_call_duration,
    count(*) FILTER (call_date < DATE '2025-06-29' AND loan_status = 'ACTIVE') AS followups_pending
FROM (SELECT *, call_date = DATE '2025-06-30' AS is_today FROM branch_calls)
LEFT JOIN silver_loans USING (loan_id)
LEFT JOIN (
    SELECT branch_id, sum(amount) AS paid
    FROM (SELECT DISTINCT branch_id, loan_id FROM branch_calls JOIN silver_loans USING (loan_id))
    JOIN silver_payments USING (loan_id)
    WHERE payment_date = DATE '2025-06-30'
    GROUP BY branch_id
) USING (branch_id)
GROUP BY branch_id
