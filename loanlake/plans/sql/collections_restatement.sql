WITH last_versions AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY etl_loaded_at DESC) = 1
), reported AS (
    SELECT payment_id, payment_date AS report_date, amount AS reported
    FROM payment_versions v
    WHERE payment_status = 'SUCCESS' AND etl_loaded_at = (
        SELECT max(etl_loaded_at) FROM payment_versions w
        WHERE w.payment_id = v.payment_id AND w.etl_loaded_at::DATE <= v.payment_date
    )
), settled AS (
    SELECT payment_id, payment_date AS report_date, amount AS settled
    FROM last_versions WHERE payment_status = 'SUCCESS' AND payment_date IS NOT NULL
)
SELECT report_date,
    coalesce(sum(reported), 0)::DECIMAL(25,2) AS reported_amount,
    coalesce(sum(settled) FILTER (reported IS NULL), 0)::DECIMAL(25,2) AS late_amount,
    coalesce(sum(reported) FILTER (payment_status <> 'SUCCESS'), 0)::DECIMAL(25,2)
        AS reversed_amount,
    coalesce(sum(reported) FILTER (payment_status = 'SUCCESS' AND settled IS NULL), 0)
        ::DECIMAL(25,2) AS redated_amount,
    coalesce(sum(settled - reported), 0)::DECIMAL(25,2) AS corrected_amount,
    coalesce(sum(settled), 0)::DECIMAL(25,2) AS final_amount
FROM reported
FULL JOIN settled USING (payment_id, report_date)
JOIN last_versions USING (payment_id)
GROUP BY report_date
