SELECT coalesce(lender_id, 'unknown') AS lender_id, loan_aging_bucket,
    count(*) AS total_loans_count,
    sum(principal_amount) AS total_principal_disbursed,
    count(*) FILTER (npa_flag) AS npa_count,
    coalesce(sum(principal_amount) FILTER (npa_flag), 0) AS npa_amount,
    coalesce(sum(amount) FILTER (payment_date = DATE '2025-06-30'), 0) AS total_collected_today,
    coalesce(100 * sum(total_paid)::DOUBLE / nullif(sum(principal_amount), 0)::DOUBLE, 0)
        AS collection_efficiency_pct,
    coalesce(sum(amount), 0) AS total_collected
FROM silver_loans LEFT JOIN silver_payments USING (loan_id)
GROUP BY 1, 2
