SELECT partition_id, log_offset, round_id, player_id, agent_id, game_code, bet_amount, net_win,
       currency, balance_before, balance_after, is_free_spin, jackpot_win, round_time
FROM payloads
WHERE topic = 'slot_rounds' AND has_payload
