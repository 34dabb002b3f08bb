SELECT topic, partition_id, log_offset, error FROM decoded WHERE error NOTNULL
UNION ALL BY NAME
SELECT topic, partition_id, log_offset, round_id, player_id, agent_id, game_code, bet_amount,
       net_win, currency, balance_before, balance_after,
       coalesce(is_free_spin, false) AS is_free_spin, coalesce(jackpot_win, 0) AS jackpot_win,
       round_time
FROM decoded
WHERE error ISNULL
