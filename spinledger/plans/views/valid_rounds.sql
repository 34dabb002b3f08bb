-- The valid records of the round topic, numbered per round id in log order.
SELECT partition_id, log_offset, log_time, round_id, player_id, agent_id, game_code, bet_amount,
       net_win, currency, balance_before, balance_after, is_free_spin, jackpot_win, round_time,
       row_number() OVER (PARTITION BY round_id ORDER BY log_time, partition_id, log_offset)
           AS copy_no
FROM validated
WHERE topic = 'slot_rounds' AND fault ISNULL
