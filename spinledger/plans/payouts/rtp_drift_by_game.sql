SELECT game_code, count(*) AS n_rounds, sum(bet_amount) AS bet_total, sum(net_win) AS payout_total,
       payout_total / nullif(bet_total, 0) AS rtp, rtp - 0.96 AS drift
FROM ledger_rounds
GROUP BY game_code
