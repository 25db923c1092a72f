WITH spans AS (
    SELECT agent_id, call_id, call_start_time::DATE AS report_date, call_duration_sec,
        epoch_us(call_start_time) AS starts, starts + 1000000 * call_duration_sec AS ends
    FROM silver_calls
    WHERE agent_id IS NOT NULL AND call_start_time IS NOT NULL AND call_duration_sec > 0
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM spans e
        WHERE e.agent_id = s.agent_id AND e.report_date = s.report_date AND e.ends > s.starts
            AND (e.starts, e.call_id) < (s.starts, s.call_id)
    ) AS is_overlapping
    FROM spans s
), stretches AS (
    SELECT agent_id, report_date, count(*) AS calls, sum(call_duration_sec) AS reported,
        max(ends) - min(starts) AS busy
    FROM (
        SELECT *, count(*) FILTER (NOT is_overlapping)
            OVER (PARTITION BY agent_id, report_date ORDER BY starts, call_id) AS stretch
        FROM marked
    )
    GROUP BY agent_id, report_date, stretch
)
SELECT agent_id, report_date, sum(calls)::BIGINT AS calls,
    sum(calls - 1)::BIGINT AS overlapping_calls, sum(reported)::BIGINT AS reported_seconds,
    sum(busy) / 1000000 AS busy_seconds
FROM stretches
GROUP BY agent_id, report_date
HAVING overlapping_calls > 0
