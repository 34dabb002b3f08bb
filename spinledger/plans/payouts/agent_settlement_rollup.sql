SELECT CASE grouping(agent_id, round_day) WHEN 0 THEN 'day' WHEN 1 THEN 'agent' ELSE 'currency' END
           AS rollup_level,
       currency, agent_id, round_day, count(*) AS n_rounds, count(DISTINCT player_id) AS n_players,
       sum(bet_amount) AS bet_total, sum(net_win) AS payout_total,
       sum(jackpot_win) AS jackpot_total,
       bet_total - payout_total AS house_win
FROM (SELECT *, round_time::DATE AS round_day FROM ledger_rounds)
GROUP BY currency, ROLLUP (agent_id, round_day)
