SELECT crm_id, loan_id, customer_id, interaction_type, @utc(interaction_date) AS interaction_date,
    notes, @utc(created_at) AS created_at, @utc(updated_at) AS updated_at, batch_no,
    TIMESTAMP '2025-06-30 23:59:59' + to_milliseconds(batch_no - 1) AS etl_loaded_at
FROM crm_interactions
JOIN change_batches ON @utc(updated_at) > cursor_before AND @utc(updated_at) <= cursor_after
WHERE source = 'crm'
