SELECT source, updated_at::DATE AS change_date, count(*) AS rows_stored,
    count(DISTINCT id) AS distinct_ids, max(updated_at) AS max_updated_at
FROM (SELECT DISTINCT source, id, updated_at FROM source_changes WHERE updated_at IS NOT NULL)
GROUP BY 1, 2
