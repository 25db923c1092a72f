SELECT * FROM hr_agent_performance_daily
