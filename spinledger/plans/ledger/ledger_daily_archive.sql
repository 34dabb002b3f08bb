SELECT round_time::DATE AS round_day, count(*) AS n_rounds, count(DISTINCT player_id) AS n_players,
       sum(bet_amount) AS bet_total, sum(net_win) AS payout_total,
       min(round_time) AS first_time, max(round_time) AS last_time
FROM ledger_rounds
GROUP BY ALL
