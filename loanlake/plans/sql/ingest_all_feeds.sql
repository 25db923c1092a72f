SELECT file_id, source, file_name,
    CASE WHEN message IS NOT NULL THEN 'failed' WHEN warned > 0 THEN 'partial' ELSE 'success' END
        AS status,
    coalesce(lines, 0) AS total_rows,
    if(message IS NULL, total_rows, 0) AS rows_written,
    total_rows - rows_written AS rows_skipped,
    coalesce(warned, 0)::BIGINT AS rows_warned,
    message AS error_msg
FROM waiting_files
LEFT JOIN (SELECT file_id, count(*) AS lines FROM feed_lines GROUP BY file_id) USING (file_id)
LEFT JOIN (
    SELECT file_id, sum(violations) FILTER (severity = 'warning') AS warned,
        string_agg(label || if(violations > 0, ' in ' || violations || ' line(s)', ''), '; '
            ORDER BY label) FILTER (severity = 'error') AS message
    FROM (SELECT *, rule_name || ':' || column_name AS label FROM validation_report)
    GROUP BY file_id
) USING (file_id)
