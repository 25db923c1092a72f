SELECT lender_id, loan_aging_bucket, total_principal_disbursed AS bucket_principal,
    total_disbursed, npa_ratio, collection_efficiency
FROM lender_portfolio_summary JOIN lender_kpis USING (lender_id)
