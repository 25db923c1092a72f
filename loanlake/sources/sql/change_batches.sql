-- Each batch ends at the time of the 50,000th row after the batch before it.
WITH RECURSIVE batches AS (
    SELECT source, 0 AS batch_no, cursor_at AS cursor_before, cursor_at AS cursor_after
    FROM source_cursors
    UNION ALL
    SELECT source, batch_no + 1, cursor_after, max(updated_at)
    FROM (
        SELECT b.source, b.batch_no, b.cursor_after, c.updated_at
        FROM batches b
        JOIN source_changes c ON c.source = b.source AND c.updated_at > b.cursor_after
        QUALIFY row_number() OVER (PARTITION BY b.source ORDER BY c.updated_at) <= 50000
    )
    GROUP BY source, batch_no, cursor_after
)
SELECT * FROM batches WHERE batch_no > 0
