SELECT file_id, source, rule_name, column_name, severity, count(row_no) AS violations,
    coalesce((list(row_no ORDER BY row_no) FILTER (row_no IS NOT NULL))[:25], []) AS first_rows,
    bool_and(severity <> 'error') OVER (PARTITION BY file_id) AS file_is_valid
FROM file_findings
GROUP BY 1, 2, 3, 4, 5
