SELECT player_game_key, count(*) AS n_rounds, count(*) FILTER (round_net > 0) AS n_ahead,
       max(round_net) AS best_round, min(round_net) AS worst_round
FROM keyed_rounds
GROUP BY ALL
