SELECT partition_id, log_offset, player_game_key, round(round_net, 6) AS round_net,
       round(sum(round_net) OVER (
           PARTITION BY player_game_key ORDER BY log_time, partition_id, log_offset), 6)
               AS running_net
FROM keyed_rounds
