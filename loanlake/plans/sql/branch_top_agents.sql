-- The mean is taken in whole hundredths, so that an exact half can be sent to the even side.
SELECT branch_id, report_date,
    (row_number() OVER (PARTITION BY branch_id, report_date
        ORDER BY calls_successful DESC, calls_made DESC, agent_id))::INTEGER AS agent_rank,
    agent_id, calls_made, calls_successful,
    (hundredths + (2 * rest > calls_made OR 2 * rest = calls_made AND hundredths % 2 = 1)::INTEGER)
        / 100 AS avg_call_duration_sec
FROM (
    SELECT branch_id, call_start_time::DATE AS report_date, agent_id, count(*) AS calls_made,
        count(*) FILTER (call_success_flag) AS calls_successful,
        100 * sum(call_duration_sec) // count(*) AS hundredths,
        100 * sum(call_duration_sec) % count(*) AS rest
    FROM silver_calls JOIN agents USING (agent_id)
    WHERE call_start_time IS NOT NULL AND NOT @blank(branch_id)
    GROUP BY 1, 2, 3
)
QUALIFY agent_rank <= 5
