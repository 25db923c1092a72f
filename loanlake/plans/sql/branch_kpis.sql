SELECT branch_id, DATE '2025-06-30' AS report_date,
    coalesce(agents_active_today, 0) AS agents_active_today,
    coalesce(total_calls_made, 0) AS calls_made,
    coalesce(calls_successful, 0) AS calls_successful,
    coalesce(collection_today, 0) AS collection_today,
    coalesce(collection_target, 0) AS collection_target,
    coalesce(target_achievement_pct, 0) AS target_pct,
    coalesce(followups_pending, 0) AS followups_pending
FROM (
    SELECT branch_id FROM agents WHERE NOT @blank(branch_id)
    UNION SELECT 'unknown'
)
LEFT JOIN manager_branch_summary USING (branch_id)
