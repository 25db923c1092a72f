WITH RECURSIVE states AS (
    SELECT ['CURRENT', '1-30 DPD', '31-60 DPD', '61-90 DPD', 'NPA', 'CLOSED'] AS names
), chances AS (
    SELECT origin, target,
        coalesce(sum(if(to_state = target, loans, 0)) / sum(loans), (origin = target)::INTEGER)
            AS chance
    FROM (SELECT *, unnest(names) AS target FROM (SELECT *, unnest(names) AS origin FROM states))
    LEFT JOIN bucket_roll_rates ON from_state = origin
    GROUP BY 1, 2
), forecast AS (
    SELECT coalesce(lender_id, 'unknown') AS lender_id, 0 AS months_ahead, state AS loan_state,
        (count(*) FILTER (state = if(loan_status = 'CLOSED', 'CLOSED', loan_aging_bucket)))::DOUBLE
            AS expected_loans
    FROM (SELECT *, unnest((SELECT names FROM states)) AS state FROM silver_loans)
    GROUP BY 1, 3
    UNION ALL
    SELECT lender_id, months_ahead + 1, target, sum(expected_loans * chance)
    FROM forecast JOIN chances ON origin = loan_state
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT * FROM forecast
