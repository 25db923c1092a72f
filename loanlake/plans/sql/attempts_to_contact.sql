SELECT *, 100 * loans_reached / loans_tried AS reach_pct,
    100 * sum(loans_reached) OVER so_far / first_value(loans_tried) OVER so_far AS cumulative_pct
FROM (
    SELECT loan_aging_bucket, contact_attempt_seq AS attempt_no, count(*) AS loans_tried,
        count(*) FILTER (call_success_flag) AS loans_reached
    FROM (
        SELECT * FROM silver_calls
        QUALIFY coalesce(contact_attempt_seq
            <= min(contact_attempt_seq) FILTER (call_success_flag)
                OVER (PARTITION BY loan_id), true)
    )
    JOIN silver_loans USING (loan_id)
    GROUP BY 1, 2
)
WINDOW so_far AS (PARTITION BY loan_aging_bucket ORDER BY attempt_no)
