SELECT c.*, c.call_start_time::DATE AS call_date, a.agent_id AS listed_agent,
    coalesce(@text(a.branch_id), 'unknown') AS branch_id
FROM silver_calls c LEFT JOIN agents a ON a.agent_id = c.agent_id
