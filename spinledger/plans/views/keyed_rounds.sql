-- The records of the round topic that count towards net win.
SELECT partition_id, log_offset, log_time, round_id, player_id, agent_id, game_code,
       bet_amount, net_win,
       player_id || '_' || game_code AS player_game_key,
       net_win - bet_amount AS round_net
FROM payloads
WHERE topic = 'slot_rounds' AND player_game_key NOTNULL AND round_net NOTNULL
