SELECT cells['loan_id'] AS loan_id, cells['borrower_id'] AS borrower_id,
    @money(cells['principal_amount']) AS principal_amount,
    @money(cells['emi_amount']) AS emi_amount,
    if(map_contains(cells, 'tenure_months'), @whole(cells['tenure_months']), 12) AS tenure_months,
    if(map_contains(cells, 'days_overdue'), @whole(cells['days_overdue']), 0) AS dpd_days,
    false AS npa_flag, arrived_at AS created_at
FROM file_rows
WHERE source = 'loans'
    AND file_id NOT IN (SELECT file_id FROM file_findings WHERE severity = 'error')
    AND cells['loan_id'] NOT IN (SELECT loan_id FROM loans_raw)
QUALIFY row_number() OVER (PARTITION BY cells['loan_id'] ORDER BY arrived_at, file_id) = 1
