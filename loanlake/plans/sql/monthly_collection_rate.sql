SELECT snapshot_date + 1 AS report_month, coalesce(lender_id, 'unknown') AS lender_id,
    loan_aging_bucket, count(*) AS loans_due, sum(emi_amount)::DECIMAL(25,2) AS amount_due,
    sum(receipts)::DECIMAL(25,2) AS amount_collected,
    count(*) FILTER (receipts >= emi_amount) AS loans_paid_in_full,
    100 * amount_collected::DOUBLE / amount_due::DOUBLE AS collection_pct
FROM (
    SELECT *, (
        SELECT coalesce(sum(amount), 0) FROM silver_payments p
        WHERE p.loan_id = s.loan_id AND payment_status = 'SUCCESS'
            AND date_trunc('month', payment_date) = s.snapshot_date + 1
    ) AS receipts
    FROM loan_snapshots s
    WHERE snapshot_date = last_day(snapshot_date) AND snapshot_date < DATE '2025-06-30'
        AND emi_amount > 0 AND coalesce(loan_status, '') NOT IN ('CLOSED', 'WRITTEN_OFF')
)
GROUP BY 1, 2, 3
