SELECT current_state, action_no, next_state, count(*) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY current_state, action_no) AS probability,
       avg(reward) AS mean_reward, max(reward) AS max_reward,
       sum(count(*)) OVER (PARTITION BY current_state)::BIGINT AS state_rows,
       sum(count(*)) OVER (ORDER BY current_state)::BIGINT - state_rows AS state_offset
FROM state_transitions
WHERE isfinite(reward) AND next_state IS NOT NULL
GROUP BY current_state, action_no, next_state
