SELECT snapshot_date, coalesce(lender_id, 'unknown') AS lender_id, loan_aging_bucket,
    count(*) AS loans, sum(principal_amount)::DECIMAL(25,2) AS principal,
    coalesce(sum(principal_amount) FILTER (npa_flag), 0)::DECIMAL(25,2) AS npa_amount
FROM loan_snapshots
GROUP BY 1, 2, 3
