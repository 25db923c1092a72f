SELECT loan_id, min(call_start_time) AS session_start, max(call_start_time) AS last_call_at,
    count(*) AS calls, count(DISTINCT agent_id) AS agents, bool_or(call_success_flag) AS reached
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY loan_id ORDER BY call_start_time) AS burst
    FROM (
        SELECT *, call_start_time - INTERVAL 30 MINUTE
            >= lag(call_start_time) OVER (PARTITION BY loan_id ORDER BY call_start_time) AS opens
        FROM silver_calls
        WHERE loan_id IS NOT NULL AND call_start_time IS NOT NULL
    )
)
GROUP BY loan_id, burst
