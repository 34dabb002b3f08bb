WITH marked AS (
    SELECT *, round_time > INTERVAL 30 MINUTE + lag(round_time) OVER (
               PARTITION BY player_id ORDER BY round_time) AS opens
    FROM ledger_rounds
)
SELECT player_id, min(round_time) AS session_start, max(round_time) AS session_end,
       count(*) AS n_rounds, count(DISTINCT game_code) AS n_games, sum(bet_amount) AS bet_total,
       sum(net_win::DECIMAL(19, 2) - bet_amount) AS net_total
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player_id ORDER BY round_time)
               AS session_no
    FROM marked
)
GROUP BY player_id, session_no
