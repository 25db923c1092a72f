SELECT DISTINCT
    loan_id,
    @text(borrower_id) AS borrower_id,
    @text(lender_id) AS lender_id,
    coalesce(@money(principal_amount), 0) AS principal_amount,
    coalesce(@money(emi_amount), 0) AS emi_amount,
    coalesce(@whole(tenure_months), 12) AS tenure_months,
    @code(loan_status) AS loan_status,
    coalesce(@date(due_date), @date(next_due_date)) AS due_date,
    @date(disbursement_date) AS disbursement_date,
    coalesce(@money(total_paid), 0) AS total_paid,
    @utc(etl_loaded_at) AS etl_loaded_at
FROM loans_raw
