-- Per id: the last value supplied for each column, and the first and last file that had the id.
SELECT source, id, supplied, first_at, last_at, last_file
FROM (
    SELECT source, id, map_from_entries(list((column_name, cell))) AS supplied
    FROM (
        SELECT * FROM accepted_cells
        QUALIFY row_number() OVER (PARTITION BY source, id, column_name
            ORDER BY arrived_at DESC, file_id DESC, edited_at DESC NULLS LAST, row_no DESC) = 1
    )
    GROUP BY source, id
)
JOIN (
    SELECT source, id, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
        last(file_name ORDER BY arrived_at, file_id) AS last_file
    FROM accepted_cells
    GROUP BY source, id
) USING (source, id)
