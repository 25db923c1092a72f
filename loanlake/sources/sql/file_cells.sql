-- One row per line and column of its file.
WITH split AS (
    SELECT file_id, row_no,
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM feed_lines
), decoded AS (
    SELECT file_id, source, row_no, column_name, place,
        nullif(CASE WHEN fields[place] LIKE '"%' THEN replace(fields[place][2:-2], '""', '"')
                    ELSE fields[place] END, '') AS cell
    FROM split JOIN file_columns USING (file_id)
)
SELECT file_id, source, row_no, column_name,
    first(cell ORDER BY cell IS NULL, place) AS cell
FROM decoded
GROUP BY 1, 2, 3, 4
