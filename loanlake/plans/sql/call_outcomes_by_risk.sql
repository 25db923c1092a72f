SELECT coalesce(risk, 'UNKNOWN') AS risk_category,
    coalesce(call_direction, 'UNKNOWN') AS call_direction, call_hour, count(*) AS calls,
    count(*) FILTER (call_success_flag) AS calls_successful,
    100 * calls_successful / calls AS success_pct
FROM (
    SELECT c.*, @code(risk_category) AS risk
    FROM silver_calls c
    LEFT JOIN crm_raw m
        ON m.customer_id = c.customer_id AND @utc(m.etl_loaded_at) <= call_start_time
    WHERE call_start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY m.etl_loaded_at DESC) = 1
)
GROUP BY 1, 2, 3
