SELECT
    coalesce(id, loan_id) AS loan_id,
    @landed(borrower_id) AS borrower_id,
    @landed(lender_id) AS lender_id,
    @landed(principal_amount) AS principal_amount,
    @landed(outstanding_amount) AS outstanding_amount,
    @landed(emi_amount) AS emi_amount,
    @landed(interest_rate) AS interest_rate,
    @landed(tenure_months) AS tenure_months,
    @landed(total_paid) AS total_paid,
    @landed(due_date) AS due_date,
    @landed(next_due_date) AS next_due_date,
    @landed(days_overdue) AS days_overdue,
    @landed(loan_status) AS loan_status,
    @landed(disbursement_date) AS disbursement_date,
    @landed(phone_number) AS phone_number,
    coalesce(last_file, source_file) AS source_file,
    coalesce(@utc(first_stored), first_at) AS created_at,
    coalesce(last_at, @utc(updated_at)) AS updated_at
FROM latest_loans
JOIN (SELECT loan_id, min(updated_at) AS first_stored FROM loans_raw GROUP BY loan_id)
    USING (loan_id)
FULL JOIN (SELECT * FROM landed_changes WHERE source = 'loans') ON id = loan_id
