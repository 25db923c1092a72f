SELECT loan_id, borrower_id, lender_id, principal_amount, total_paid, loan_status, due_date,
    dpd_days, loan_aging_bucket, npa_flag, overdue_amount, etl_loaded_at
FROM silver_loans
