-- Open columns: segment
SELECT player_id, ln(count(*)) AS log_rounds, ln(1 + avg(abs(bet_amount))) AS log_stake,
       avg((net_win > 0)::INT) AS hit_rate, ln(count(DISTINCT round_time::DATE)) AS log_days
FROM ledger_rounds
GROUP BY ALL
