SELECT batch_no, cursor_before, cursor_after, count(*) AS rows_written,
    count(DISTINCT id) AS distinct_ids
FROM change_batches JOIN source_changes USING (source)
WHERE source = 'messages' AND updated_at > cursor_before AND updated_at <= cursor_after
GROUP BY 1, 2, 3
