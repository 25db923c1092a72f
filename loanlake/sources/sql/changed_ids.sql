SELECT source, id, count(*) FILTER (updated_at > cursor_at) AS rows_appended,
    bool_and(updated_at > cursor_at) AS is_new,
    greatest(cursor_at, max(max(updated_at)) OVER (PARTITION BY source)) AS cursor_after
FROM source_changes JOIN source_cursors USING (source)
GROUP BY source, id, cursor_at
