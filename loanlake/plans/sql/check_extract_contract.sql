SELECT source, updated_at::DATE AS change_date, count(*) AS pending_rows, 0 AS missing_columns,
    count(*) FILTER (has_blanks) AS rows_with_blanks,
    count(*) FILTER (is_mistyped) AS type_failures, type_failures = 0 AS passed
FROM pending_changes
GROUP BY 1, 2
