-- Every loan on every day, as it was known on that day.
SELECT *,
    CASE WHEN dpd_days = 0 THEN 'CURRENT' WHEN dpd_days <= 30 THEN '1-30 DPD'
         WHEN dpd_days <= 60 THEN '31-60 DPD' WHEN dpd_days <= 90 THEN '61-90 DPD'
         ELSE 'NPA' END AS loan_aging_bucket,
    if(loan_status = 'CLOSED', 'CLOSED', loan_aging_bucket) AS loan_state,
    coalesce(dpd_days > 90 OR loan_status = 'NPA', false) AS npa_flag
FROM (
    SELECT *,
        CASE WHEN loan_status = 'CLOSED' OR due_date IS NULL THEN 0
             ELSE greatest(snapshot_date - due_date, 0) END::INTEGER AS dpd_days
    FROM (
        SELECT range::DATE AS snapshot_date
        FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY)
    )
    JOIN loan_versions ON etl_loaded_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY etl_loaded_at DESC) = 1
)
