-- Open columns: rtp_low, rtp_high, drifted
SELECT game_code, count(*) AS n_rounds, sum(net_win) / sum(bet_amount) AS rtp
FROM ledger_rounds
WHERE bet_amount > 0
GROUP BY ALL
