SELECT c.*, file_name, arrived_at,
    max(cell) FILTER (column_name = id_column) OVER line AS id,
    max(CASE WHEN c.source = 'crm' AND column_name = 'last_updated' THEN @time(cell) END)
        OVER line AS edited_at
FROM file_cells c JOIN waiting_files USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM file_findings WHERE severity = 'error')
WINDOW line AS (PARTITION BY file_id, row_no)
