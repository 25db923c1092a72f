SELECT branch_id, report_date,
    coalesce(agents_active, 0) AS agents_active_today,
    coalesce(total_calls_made, 0) AS calls_made,
    coalesce(calls_successful, 0) AS calls_successful,
    coalesce(collection_amount, 0) AS collection_today,
    coalesce(followups_pending, 0) AS followups_pending,
    (total_calls_made IS NOT NULL)::BIGINT AS exported_rows,
    coalesce(collection_amount, 0) AS exported_collection
FROM (
    SELECT branch_id,
        unnest(generate_series(DATE '2025-01-01', report_date, INTERVAL 1 DAY))::DATE AS report_date
    FROM branch_kpis
)
LEFT JOIN (
    SELECT * FROM branch_summary_backfill WHERE report_date < DATE '2025-06-30'
    UNION ALL
    SELECT branch_id, report_date, agents_active_today, total_calls_made, calls_successful,
        collection_today, followups_pending
    FROM manager_branch_summary
) USING (branch_id, report_date)
