SELECT cells['loan_id'] AS loan_id, cells['borrower_id'] AS borrower_id,
    cells['lender_id'] AS lender_id, @money(cells['principal_amount']) AS principal_amount,
    (@number(cells['interest_rate']))::VARCHAR::DOUBLE AS interest_rate,
    @date(cells['disbursement_date']) AS disbursement_date, cells['loan_status'] AS loan_status,
    cells['phone_number'] AS phone_number, file_name AS source_file,
    TIMESTAMP '2025-06-30 23:59:59' AS ingested_at
FROM file_rows
WHERE source = 'loans'
