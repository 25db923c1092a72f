SELECT DISTINCT
    call_id,
    @text(loan_id) AS loan_id,
    @text(customer_id) AS customer_id,
    @text(agent_id) AS agent_id,
    @time(call_start_time) AS call_start_time,
    coalesce(@whole(call_duration_sec), @whole(duration_seconds), 0)::BIGINT AS call_duration_sec,
    @code(call_status) AS call_status,
    @code(call_direction) AS call_direction,
    @text(transcript) AS transcript,
    @utc(etl_loaded_at) AS etl_loaded_at
FROM calls_raw
