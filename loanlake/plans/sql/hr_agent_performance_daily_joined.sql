SELECT agent_id, call_start_time::DATE AS report_date, count(*) AS total_calls,
    count(*) FILTER (call_status = 'COMPLETED') AS calls_completed,
    100 * calls_completed / total_calls AS call_success_rate,
    sum(call_duration_sec) / 60 AS total_talk_time_min,
    avg(call_duration_sec) FILTER (call_duration_sec > 0) AS avg_call_duration_sec,
    coalesce(sum(amount) FILTER (payment_date = call_start_time::DATE), 0) AS amount_collected,
    count(*) FILTER (loan_status = 'CLOSED') AS loans_resolved
FROM silver_calls LEFT JOIN silver_payments USING (loan_id) LEFT JOIN silver_loans USING (loan_id)
GROUP BY 1, 2
