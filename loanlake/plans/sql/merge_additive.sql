SELECT agent_id, date_trunc('month', call_start_time)::DATE AS report_month,
    count(*) AS total_calls,
    count(*) FILTER (call_status = 'COMPLETED') AS calls_completed,
    sum(call_duration_sec)::BIGINT AS talk_seconds,
    count(*) FILTER (etl_loaded_at >= TIMESTAMP '2025-06-15') AS calls_added,
    100 * calls_completed / total_calls AS call_success_rate
FROM (
    SELECT * FROM call_versions
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY etl_loaded_at) = 1
)
WHERE agent_id IS NOT NULL AND call_start_time IS NOT NULL
GROUP BY 1, 2
