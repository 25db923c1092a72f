SELECT log_id, source, file_name, row_count, avg(row_count) OVER recent AS baseline_rows,
    coalesce(2 * abs(row_count::HUGEINT * count(*) OVER recent - sum(row_count) OVER recent)
        > sum(row_count) OVER recent, false) AS warned
FROM ingestion_log
WHERE @code(status) IS DISTINCT FROM 'FAILED'
WINDOW recent AS (
    PARTITION BY source ORDER BY logged_at, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
