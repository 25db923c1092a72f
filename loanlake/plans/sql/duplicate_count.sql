WITH ids AS (
    SELECT file_id, f.source, arrived_at, cell AS id, count(*) AS copies
    FROM file_cells JOIN waiting_files f USING (file_id)
    WHERE column_name = id_column
    GROUP BY 1, 2, 3, 4
)
SELECT file_id, source,
    (SELECT count(*) FROM feed_lines l WHERE l.file_id = f.file_id) AS total_rows,
    (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM ids WHERE ids.file_id = f.file_id)
        AS duplicate_count,
    (SELECT count(DISTINCT id) FROM ids later JOIN ids earlier USING (source, id)
     WHERE later.file_id = f.file_id
        AND (earlier.arrived_at, earlier.file_id) < (later.arrived_at, later.file_id)) AS resent_ids
FROM waiting_files f
