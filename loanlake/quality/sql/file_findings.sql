WITH own AS (SELECT * FROM line_findings UNION ALL SELECT * FROM missing_columns),
known AS (
    SELECT loan_id FROM loans_raw
    UNION
    SELECT cell FROM file_cells
    WHERE source = 'loans' AND column_name = 'loan_id'
        AND file_id NOT IN (SELECT file_id FROM own WHERE severity = 'error')
)
SELECT * FROM own
UNION ALL
SELECT file_id, source, row_no, 'unknown_loan', column_name, 'error'
FROM file_cells ANTI JOIN known ON loan_id = cell
WHERE source = 'calls' AND column_name = 'loan_id' AND NOT @blank(cell)
