SELECT * FROM agent_assigned_loans
