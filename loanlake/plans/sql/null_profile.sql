SELECT file_id, source, column_name, count(row_no) AS total_rows,
    count(row_no) FILTER (cell IS NULL) AS null_count,
    count(row_no) FILTER (@blank(cell)) AS blank_count
FROM (SELECT DISTINCT file_id, source, column_name FROM file_columns)
LEFT JOIN file_cells USING (file_id, source, column_name)
GROUP BY 1, 2, 3
