SELECT file_id, source, place, coalesce(canonical, spelling) AS column_name
FROM (
    SELECT file_id, source, trim(unnest(names), '"') AS spelling,
        generate_subscripts(names, 1) AS place
    FROM (SELECT *, string_split(header_line, ',') AS names FROM waiting_files)
)
LEFT JOIN (VALUES
    ('loans', 'LoanID', 'loan_id'), ('loans', 'loanid', 'loan_id'),
    ('loans', 'BorrowerID', 'borrower_id'), ('loans', 'CustomerID', 'borrower_id'),
    ('loans', 'customer_id', 'borrower_id'), ('loans', 'Amt', 'principal_amount'),
    ('loans', 'Principal', 'principal_amount'), ('loans', 'loan_amount', 'principal_amount'),
    ('loans', 'DisbursementDate', 'disbursement_date'), ('loans', 'LoanStatus', 'loan_status'),
    ('calls', 'CallID', 'call_id'), ('calls', 'LoanID', 'loan_id'),
    ('calls', 'AgentID', 'agent_id'), ('calls', 'duration_seconds', 'call_duration_sec'),
    ('messages', 'sent_at', 'sent_time'), ('messages', 'message_type', 'channel')
) AS aliases(source, spelling, canonical) USING (source, spelling)
