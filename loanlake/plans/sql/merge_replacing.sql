WITH calls AS (
    SELECT * FROM call_versions WHERE etl_loaded_at < TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY etl_loaded_at DESC) = 1
), both_lists AS (
    SELECT coalesce(a.agent_id, 'unassigned') AS agent_id, l.loan_id, snapshot_date, dpd_days,
        (principal_amount - total_paid)::DECIMAL(15,2) AS overdue_amount,
        call_start_time AS last_call_at, call_status AS last_call_status
    FROM loan_snapshots l
    LEFT JOIN calls c ON c.loan_id = l.loan_id
    LEFT JOIN agents a ON a.agent_id = c.agent_id
    WHERE snapshot_date = DATE '2025-05-31'
    QUALIFY row_number() OVER (PARTITION BY l.loan_id, coalesce(a.agent_id, 'unassigned')
        ORDER BY call_start_time DESC NULLS LAST, call_id DESC) = 1
    UNION ALL
    SELECT agent_id, loan_id, DATE '2025-06-30', dpd_days, overdue_amount, last_call_at,
        last_call_status
    FROM agent_assigned_loans
    WHERE loan_id NOT IN (SELECT loan_id FROM silver_loans WHERE loan_status = 'CLOSED')
)
SELECT agent_id, loan_id,
    CASE WHEN count(*) OVER pair = 2 THEN 'replaced'
         WHEN snapshot_date = DATE '2025-06-30' THEN 'inserted' ELSE 'kept' END AS merge_action,
    * EXCLUDE (agent_id, loan_id)
FROM both_lists
WINDOW pair AS (PARTITION BY agent_id, loan_id)
QUALIFY snapshot_date = max(snapshot_date) OVER pair
