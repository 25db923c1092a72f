SELECT file_id, source, NULL::BIGINT AS row_no, 'missing_column' AS rule_name, column_name,
    'error' AS severity
FROM (SELECT file_id, source, unnest(required) AS column_name FROM waiting_files)
ANTI JOIN file_columns USING (file_id, column_name)
