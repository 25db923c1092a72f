SELECT lender_id, sum(total_principal_disbursed)::DECIMAL(25,2) AS total_disbursed,
    CASE WHEN total_disbursed > 0 THEN 100 * sum(npa_amount)::DOUBLE / total_disbursed::DOUBLE
         ELSE 0 END AS npa_ratio,
    avg(collection_efficiency_pct) AS collection_efficiency
FROM lender_portfolio_summary
GROUP BY lender_id
