SELECT mart, gate_passed, if(gate_passed, row_count, 0) AS row_count
FROM (
    SELECT *,
        (SELECT bool_and(passed) FROM silver_gold_gate WHERE table_name <> 'silver_messages')
            AS gate_passed
    FROM gold_row_counts
)
