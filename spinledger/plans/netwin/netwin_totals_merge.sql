WITH added AS (
    SELECT player_game_key, count(*) AS n, sum(round_net) AS net FROM keyed_rounds GROUP BY ALL
)
SELECT player_game_key, total AS opening, coalesce(n, 0) AS n_rounds,
       round(coalesce(total, 0) + coalesce(net, 0), 6) AS net_win,
       CASE WHEN total ISNULL THEN 'inserted' WHEN n ISNULL THEN 'kept' ELSE 'updated' END
           AS merge_action
FROM latest_totals FULL JOIN added USING (player_game_key)
