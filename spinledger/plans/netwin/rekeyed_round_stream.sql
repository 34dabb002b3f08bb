-- Open columns: new_partition
SELECT partition_id AS source_partition, log_offset AS source_offset, player_game_key,
       'NET_WIN' AS member_name, round_net AS net_win
FROM keyed_rounds
