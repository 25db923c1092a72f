SELECT table_name, etl_loaded_at::DATE AS load_date, sum(copies)::BIGINT AS rows_before,
    sum(copies - 1)::BIGINT AS identical_removed,
    count(*) FILTER (NOT is_latest) AS superseded_removed, count(*) FILTER (is_latest) AS rows_kept
FROM (
    SELECT table_name, etl_loaded_at, count(*) AS copies,
        etl_loaded_at = max(etl_loaded_at) OVER (PARTITION BY table_name, id) AS is_latest
    FROM bronze_rows
    GROUP BY table_name, id, etl_loaded_at
)
GROUP BY 1, 2
