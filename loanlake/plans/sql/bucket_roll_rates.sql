SELECT a.snapshot_date AS from_date, a.loan_state AS from_state, b.loan_state AS to_state,
    count(*) AS loans, sum(a.principal_amount)::DECIMAL(25,2) AS principal,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY a.snapshot_date, a.loan_state)
        AS roll_rate_pct
FROM loan_snapshots a
JOIN loan_snapshots b ON b.loan_id = a.loan_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
WHERE a.snapshot_date = last_day(a.snapshot_date)
GROUP BY 1, 2, 3
