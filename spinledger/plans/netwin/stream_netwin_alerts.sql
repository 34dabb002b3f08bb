WITH totals AS (
    SELECT *, player_id || '_' || game_code AS player_game_key,
           sum(net_win::DECIMAL(19, 2) - bet_amount) OVER (
               PARTITION BY player_id, game_code ORDER BY log_time, partition_id, log_offset)
                   AS running_net
    FROM valid_rounds
)
SELECT partition_id, log_offset, player_game_key, round_id, running_net,
       row_number() OVER (
           PARTITION BY player_game_key ORDER BY log_time, partition_id, log_offset) AS alert_no
FROM totals
WHERE running_net >= 500 AND running_net - net_win + bet_amount < 500
