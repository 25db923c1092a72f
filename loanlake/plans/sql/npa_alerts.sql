SELECT (row_number() OVER (ORDER BY dpd_days DESC, loan_id))::INTEGER AS alert_rank,
    loan_id, borrower_id, dpd_days, overdue_amount, loan_aging_bucket, due_date
FROM silver_loans
WHERE dpd_days > 90
QUALIFY alert_rank <= 50
