SELECT file_id, source, total_rows, duplicate_count, null_counts, coalesce(failed, '') AS errors,
    coalesce(warned, '') AS warnings, failed IS NULL AS is_valid,
    TIMESTAMP '2025-06-30 23:59:59' AS checked_at
FROM duplicate_count
LEFT JOIN (
    SELECT file_id,
        '{' || string_agg('"' || column_name || '":' || null_count, ',' ORDER BY column_name) || '}'
            AS null_counts
    FROM null_profile GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, string_agg(label, ';' ORDER BY label) FILTER (severity = 'error') AS failed,
        string_agg(label, ';' ORDER BY label) FILTER (severity = 'warning') AS warned
    FROM (SELECT *, rule_name || ':' || column_name AS label FROM validation_report)
    GROUP BY file_id
) USING (file_id)
