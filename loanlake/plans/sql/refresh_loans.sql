SELECT s.* EXCLUDE (npa_count, collection_efficiency_pct), loans_changed, loans_new, cursor_after
FROM lender_portfolio_summary s
JOIN (
    SELECT coalesce(lender_id, 'unknown') AS lender_id, loan_aging_bucket, cursor_after,
        count(*) FILTER (rows_appended > 0) AS loans_changed, count(*) FILTER (is_new) AS loans_new
    FROM silver_loans JOIN changed_ids ON source = 'loans' AND id = loan_id
    GROUP BY 1, 2, 3
) USING (lender_id, loan_aging_bucket)
