SELECT coalesce(lender_id, 'unknown') AS lender_id, loan_aging_bucket,
    count(*) AS total_loans_count,
    sum(principal_amount)::DECIMAL(25,2) AS total_principal_disbursed,
    count(*) FILTER (npa_flag) AS npa_count,
    coalesce(sum(principal_amount) FILTER (npa_flag), 0)::DECIMAL(25,2) AS npa_amount,
    coalesce(sum(paid), 0)::DECIMAL(25,2) AS total_collected_today,
    coalesce(100 * sum(total_paid)::DOUBLE / nullif(sum(principal_amount), 0)::DOUBLE, 0)
        AS collection_efficiency_pct
FROM silver_loans
LEFT JOIN (
    SELECT loan_id, sum(amount) AS paid FROM silver_payments
    WHERE payment_date = DATE '2025-06-30' GROUP BY loan_id
) USING (loan_id)
GROUP BY 1, 2
