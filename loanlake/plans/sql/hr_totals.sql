SELECT count(*) AS total_agents, coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
    coalesce(avg(success_rate), 0) AS avg_success_rate,
    coalesce(sum(collections), 0)::DECIMAL(25,2) AS total_collections
FROM agent_records
