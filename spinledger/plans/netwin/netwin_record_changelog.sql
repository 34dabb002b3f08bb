SELECT partition_id, log_offset, player_game_key,
       round(sum(round_net) OVER (
           PARTITION BY player_game_key ORDER BY log_time, partition_id, log_offset), 6) AS net_win
FROM keyed_rounds
