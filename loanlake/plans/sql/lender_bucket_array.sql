SELECT lender_id, sum(total_loans_count)::BIGINT AS total_loans,
    list({bucket: loan_aging_bucket, loans: total_loans_count, principal: total_principal_disbursed}
         ORDER BY loan_aging_bucket) AS bucket_breakdown
FROM lender_portfolio_summary
GROUP BY lender_id
