WITH own AS (
    SELECT file_id, source, row_no, rule_name, column_name FROM line_findings
    WHERE severity = 'error'
    UNION ALL
    SELECT file_id, source, l.row_no, rule_name, column_name
    FROM missing_columns JOIN feed_lines l USING (file_id)
), known AS (
    SELECT loan_id FROM loans_raw
    UNION
    SELECT cell FROM file_cells c ANTI JOIN own USING (file_id, row_no)
    WHERE c.source = 'loans' AND c.column_name = 'loan_id'
), errors AS (
    SELECT * FROM own
    UNION ALL
    SELECT file_id, source, row_no, 'unknown_loan', column_name
    FROM file_cells ANTI JOIN known ON loan_id = cell
    WHERE source = 'calls' AND column_name = 'loan_id' AND NOT @blank(cell)
)
SELECT file_id, row_no, source,
    string_agg(rule_name || ':' || column_name, ';' ORDER BY rule_name || ':' || column_name)
        AS reasons,
    csv_line
FROM errors JOIN feed_lines USING (file_id, row_no)
GROUP BY file_id, row_no, source, csv_line
