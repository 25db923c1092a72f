SELECT agent_id, sum(total_calls)::BIGINT AS total_calls, avg(call_success_rate) AS success_rate,
    sum(total_talk_time_min) AS talk_time, sum(amount_collected)::DECIMAL(25,2) AS collections
FROM hr_agent_performance_daily
GROUP BY agent_id
