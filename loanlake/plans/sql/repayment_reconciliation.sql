WITH stated AS (
    SELECT loan_id, min(stated_at)::DATE AS opening_date, max(stated_at)::DATE AS closing_date,
        last(paid ORDER BY stated_at, etl_loaded_at) - first(paid ORDER BY stated_at, etl_loaded_at)
            AS reported
    FROM (SELECT *, @utc(updated_at) AS stated_at, @money(total_paid) AS paid FROM loans_raw)
    WHERE paid IS NOT NULL
    GROUP BY loan_id
), compared AS (
    SELECT loan_id, opening_date, closing_date, reported::DECIMAL(25,2) AS reported_amount,
        coalesce(sum(amount) FILTER (payment_date > opening_date AND payment_date <= closing_date), 0)
            ::DECIMAL(25,2) AS received_amount,
        coalesce(sum(amount) FILTER (payment_date > closing_date), 0)::DECIMAL(25,2) AS later_amount
    FROM stated
    LEFT JOIN (SELECT * FROM silver_payments WHERE payment_status = 'SUCCESS') USING (loan_id)
    GROUP BY ALL
)
SELECT loan_id, lender_id, compared.* EXCLUDE (loan_id),
    CASE WHEN reported_amount = received_amount THEN 'match'
         WHEN reported_amount > received_amount THEN 'unsupported'
         WHEN reported_amount < received_amount THEN 'unbooked'
         ELSE 'no_statement' END AS verdict
FROM silver_loans LEFT JOIN compared USING (loan_id)
