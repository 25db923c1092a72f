WITH RECURSIVE details AS (
    SELECT customer_id, 'phone ' || digits AS detail
    FROM (SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM latest_customers)
    WHERE length(digits) >= 10 AND digits NOT LIKE '%0000000000'
    UNION ALL
    SELECT customer_id, 'email ' || @code(email) FROM latest_customers WHERE NOT @blank(email)
), reachable AS (
    SELECT customer_id, customer_id AS other FROM latest_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN details a ON a.customer_id = r.other JOIN details b USING (detail)
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(loan_id) AS group_loans, count(*) FILTER (npa_flag) AS group_npa_loans,
    coalesce(sum(principal_amount), 0)::DECIMAL(25,2) AS group_principal
FROM reachable LEFT JOIN silver_loans ON borrower_id = other
GROUP BY customer_id
