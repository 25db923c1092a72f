SELECT date_trunc('month', disbursement_date)::DATE AS cohort_month, snapshot_date,
    date_diff('month', disbursement_date, snapshot_date)::INTEGER AS months_on_book,
    count(*) AS loans, count(*) FILTER (dpd_days > 30) AS loans_over_30,
    sum(principal_amount)::DECIMAL(25,2) AS principal,
    CASE WHEN principal > 0
         THEN 100 * sum(if(npa_flag, principal_amount, 0))::DOUBLE / principal::DOUBLE
         ELSE 0 END AS npa_pct
FROM loan_snapshots
WHERE snapshot_date = last_day(snapshot_date)
    AND disbursement_date BETWEEN DATE '2010-01-01' AND snapshot_date
GROUP BY 1, 2, 3
