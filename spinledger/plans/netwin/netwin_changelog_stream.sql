-- Open columns: n_changes
SELECT player_game_key, round(sum(round_net), 6) AS net_win
FROM keyed_rounds
GROUP BY ALL
