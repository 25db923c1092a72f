SELECT * EXCLUDE (etl_loaded_at),
    CASE WHEN dpd_days = 0 THEN 'CURRENT' WHEN dpd_days <= 30 THEN '1-30 DPD'
         WHEN dpd_days <= 60 THEN '31-60 DPD' WHEN dpd_days <= 90 THEN '61-90 DPD'
         ELSE 'NPA' END AS loan_aging_bucket,
    coalesce(dpd_days > 90 OR loan_status = 'NPA', false) AS npa_flag,
    (principal_amount - total_paid)::DECIMAL(15,2) AS overdue_amount,
    etl_loaded_at
FROM (
    SELECT *,
        CASE WHEN loan_status = 'CLOSED' OR due_date IS NULL THEN 0
             ELSE greatest(DATE '2025-06-30' - due_date, 0) END::INTEGER AS dpd_days
    FROM loan_versions
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY etl_loaded_at DESC) = 1
)
