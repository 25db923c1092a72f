SELECT branch_id, time_bucket(INTERVAL 15 MINUTE, call_start_time) AS window_start,
    count(*) AS calls, count(*) FILTER (call_success_flag) AS calls_successful,
    count(*) FILTER (NOT is_within_hours) AS calls_outside_hours,
    sum(call_duration_sec)::BIGINT AS talk_seconds
FROM branch_calls
WHERE call_start_time IS NOT NULL
GROUP BY 1, 2
