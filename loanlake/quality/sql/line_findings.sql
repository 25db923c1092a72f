-- Every rule that a line breaks, except the check of a call's loan.
WITH cells AS (
    SELECT c.*, required, c.source || '.' || column_name AS field,
        count(*) OVER (PARTITION BY file_id, column_name, cell) AS copies,
        bool_or(column_name = 'call_status' AND @code(cell) = 'COMPLETED')
            OVER (PARTITION BY file_id, row_no) AS is_completed
    FROM file_cells c JOIN waiting_files USING (file_id)
), checked AS (
    SELECT file_id, source, row_no, column_name, field, unnest([
        CASE WHEN @blank(cell) AND (list_contains(required, column_name)
            OR field = 'loans.phone_number') THEN 'blank' END,
        CASE WHEN field = 'loans.loan_id' AND copies > 1 AND NOT @blank(cell) THEN 'repeated' END,
        CASE WHEN field IN ('loans.principal_amount', 'payments.amount')
            AND coalesce(@money(cell), 0) <= 0 THEN 'not_positive' END,
        CASE WHEN field = 'loans.interest_rate' AND @number(cell) NOT BETWEEN 0 AND 100
            OR field = 'calls.call_duration_sec'
                AND coalesce(@number(cell), -1) NOT BETWEEN 0 AND 7200
            THEN 'out_of_range' END,
        CASE WHEN field <> 'loans.disbursement_date' THEN NULL
            WHEN @date(cell) IS NULL THEN 'bad_date'
            WHEN @date(cell) > DATE '2025-06-30' THEN 'future'
            WHEN @date(cell) < DATE '2010-01-01' THEN 'too_old' END,
        CASE WHEN field = 'loans.loan_status'
            AND coalesce(@code(cell), '') NOT IN ('ACTIVE', 'CLOSED', 'NPA', 'WRITTEN_OFF')
            THEN 'not_allowed' END,
        CASE WHEN field = 'calls.transcript' AND is_completed AND @blank(cell)
            THEN 'no_transcript' END
    ]) AS rule_name
    FROM cells
)
SELECT file_id, source, row_no, rule_name, column_name,
    if(field = 'loans.phone_number', 'warning', 'error') AS severity
FROM checked
WHERE rule_name IS NOT NULL
