SELECT lender_id,
    '{' || string_agg('"' || loan_aging_bucket || '":' || total_principal_disbursed, ','
                      ORDER BY loan_aging_bucket) || '}' AS bucket_breakdown
FROM lender_portfolio_summary
GROUP BY lender_id
