SELECT agent_id, report_date, count(*) AS total_calls,
    count(*) FILTER (call_status = 'COMPLETED') AS calls_completed,
    100 * calls_completed / total_calls AS call_success_rate,
    sum(call_duration_sec) / 60 AS total_talk_time_min,
    avg(call_duration_sec) FILTER (call_duration_sec > 0) AS avg_call_duration_sec,
    coalesce(sum(paid) FILTER (is_first), 0)::DECIMAL(25,2) AS amount_collected,
    count(DISTINCT loan_id) FILTER (loan_status = 'CLOSED') AS loans_resolved
FROM (
    SELECT *, call_start_time::DATE AS report_date,
        row_number() OVER (PARTITION BY agent_id, call_start_time::DATE, loan_id) = 1 AS is_first
    FROM silver_calls
)
LEFT JOIN (
    SELECT loan_id, payment_date AS report_date, sum(amount) AS paid
    FROM silver_payments GROUP BY 1, 2
) USING (loan_id, report_date)
LEFT JOIN silver_loans USING (loan_id)
GROUP BY agent_id, report_date
