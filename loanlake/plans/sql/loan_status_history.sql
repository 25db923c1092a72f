SELECT loan_id, period_no, loan_status, min(etl_loaded_at) AS valid_from,
    lead(min(etl_loaded_at)) OVER (PARTITION BY loan_id ORDER BY period_no) AS valid_to,
    count(*) AS versions
FROM (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY loan_id ORDER BY etl_loaded_at))::INTEGER
        AS period_no
    FROM (
        SELECT *, loan_status IS DISTINCT FROM
            lag(loan_status, 1, '') OVER (PARTITION BY loan_id ORDER BY etl_loaded_at) AS opens
        FROM loan_versions
    )
)
GROUP BY loan_id, period_no, loan_status
