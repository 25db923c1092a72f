SELECT source, cursor_at AS cursor_before, count(*) FILTER (is_taken) AS batch_rows,
    count(DISTINCT id) FILTER (is_taken) AS batch_ids,
    coalesce(max(updated_at) FILTER (is_taken), cursor_at) AS cursor_after,
    count(*) FILTER (NOT is_taken) AS rows_left
FROM source_cursors
LEFT JOIN (
    SELECT source, id, updated_at,
        rank() OVER (PARTITION BY source ORDER BY updated_at) <= 50000 AS is_taken
    FROM pending_changes
) USING (source)
GROUP BY source, cursor_at
