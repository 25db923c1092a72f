SELECT agent_id, count(*) AS total_loans, count(*) FILTER (followup_due) AS followups_due
FROM agent_assigned_loans
GROUP BY agent_id
