SELECT * EXCLUDE (etl_loaded_at),
    coalesce(call_status = 'COMPLETED' AND call_duration_sec > 30, false) AS call_success_flag,
    hour(call_start_time)::INTEGER AS call_hour,
    hour(call_start_time) BETWEEN 8 AND 19 AS is_within_hours,
    (row_number() OVER (PARTITION BY loan_id ORDER BY call_start_time NULLS LAST, call_id))::INTEGER
        AS contact_attempt_seq,
    etl_loaded_at
FROM (
    SELECT * FROM call_versions
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY etl_loaded_at DESC) = 1
)
