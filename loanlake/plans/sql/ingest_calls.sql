SELECT
    coalesce(id, call_id) AS call_id,
    @landed(loan_id) AS loan_id,
    @landed(customer_id) AS customer_id,
    @landed(agent_id) AS agent_id,
    @landed(call_start_time) AS call_start_time,
    @landed(call_end_time) AS call_end_time,
    @landed(call_duration_sec) AS call_duration_sec,
    @landed(duration_seconds) AS duration_seconds,
    @landed(phone_number) AS phone_number,
    @landed(transcript) AS transcript,
    @landed(asr_confidence) AS asr_confidence,
    @landed(call_direction) AS call_direction,
    @landed(call_status) AS call_status,
    coalesce(last_file, source_file) AS source_file,
    coalesce(last_at, @utc(updated_at)) AS updated_at
FROM latest_calls
FULL JOIN (SELECT * FROM landed_changes WHERE source = 'calls') ON id = call_id
