SELECT file_id, source, row_no, file_name, arrived_at,
    map_from_entries(list((column_name, cell))) AS cells
FROM file_cells JOIN waiting_files USING (file_id, source)
GROUP BY 1, 2, 3, 4, 5
