SELECT 'lender_portfolio_summary' AS mart, count(*) AS row_count FROM lender_portfolio_summary
UNION ALL SELECT 'agent_assigned_loans', count(*) FROM agent_assigned_loans
UNION ALL SELECT 'manager_branch_summary', count(*) FROM manager_branch_summary
UNION ALL SELECT 'hr_agent_performance_daily', count(*) FROM hr_agent_performance_daily
