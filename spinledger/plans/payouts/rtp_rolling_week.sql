WITH days AS (
    SELECT game_code, round_time::DATE AS round_day, count(*) AS n_rounds,
           sum(bet_amount) AS bets, sum(net_win) AS payouts
    FROM ledger_rounds
    GROUP BY ALL
)
SELECT game_code, round_day, n_rounds, payouts / nullif(bets, 0) AS day_rtp,
       sum(payouts) OVER last_week / nullif(sum(bets) OVER last_week, 0) AS week_rtp,
       week_rtp - 0.96 AS week_drift
FROM days
WINDOW last_week AS (PARTITION BY game_code ORDER BY round_day RANGE INTERVAL 6 DAY PRECEDING)
