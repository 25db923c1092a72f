SELECT s.* EXCLUDE (total_collected_today, collection_efficiency_pct),
    coalesce(paid, 0)::DECIMAL(25,2) AS total_collected,
    coalesce(succeeded, 0)::DECIMAL(25,2) AS total_collected_success,
    collection_efficiency_pct
FROM lender_portfolio_summary s
LEFT JOIN (
    SELECT coalesce(lender_id, 'unknown') AS lender_id, loan_aging_bucket, sum(amount) AS paid,
        sum(amount) FILTER (payment_status = 'SUCCESS') AS succeeded
    FROM silver_loans JOIN silver_payments USING (loan_id)
    GROUP BY 1, 2
) USING (lender_id, loan_aging_bucket)
