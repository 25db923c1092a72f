SELECT (row_number() OVER (ORDER BY total_calls DESC, agent_id NULLS LAST))::INTEGER
    AS agent_rank, *
FROM agent_records
QUALIFY agent_rank <= 50
