SELECT player_id, count(*) AS n_rounds, count(*) FILTER (net_win > 0) AS n_hits,
       sum(rate) AS expected_hits,
       (n_hits - expected_hits) / sqrt(sum(rate * (1 - rate))) AS z_score
FROM (SELECT *, avg((net_win > 0)::INT) OVER (PARTITION BY game_code) AS rate FROM ledger_rounds)
GROUP BY player_id
HAVING n_rounds >= 20 AND sum(rate * (1 - rate)) > 0 AND z_score > 3
