WITH copied AS (
    SELECT * FROM calls_raw
    WHERE @utc(updated_at) <= (SELECT cursor_at FROM source_cursors WHERE source = 'calls')
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY etl_loaded_at DESC) = 1
), numbered AS (
    SELECT call_id, (row_number() OVER (PARTITION BY @text(loan_id)
        ORDER BY @time(call_start_time) NULLS LAST, call_id))::INTEGER AS previous_seq
    FROM copied
)
SELECT call_id, rows_appended, loan_id, call_start_time, call_success_flag, previous_seq,
    contact_attempt_seq, cursor_after
FROM silver_calls
JOIN changed_ids ON source = 'calls' AND id = call_id
LEFT JOIN numbered USING (call_id)
WHERE rows_appended > 0 OR previous_seq <> contact_attempt_seq
