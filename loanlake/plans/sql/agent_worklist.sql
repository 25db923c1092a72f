SELECT *, count(*) OVER (PARTITION BY agent_id) AS total_loans,
    count(*) FILTER (followup_due) OVER (PARTITION BY agent_id) AS followups_due
FROM agent_assigned_loans
