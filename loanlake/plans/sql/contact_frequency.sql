SELECT loan_id, count(*) AS total_calls, max(in_week) AS peak_calls_7d,
    first(call_start_time ORDER BY in_week DESC, call_start_time) AS peak_at,
    max(in_day) AS peak_calls_day
FROM (
    SELECT loan_id, call_start_time,
        count(*) OVER (PARTITION BY loan_id ORDER BY epoch_us(call_start_time)
            RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW) AS in_week,
        count(*) OVER (PARTITION BY loan_id, call_start_time::DATE) AS in_day
    FROM silver_calls
    WHERE loan_id IS NOT NULL AND call_start_time IS NOT NULL
)
GROUP BY loan_id
