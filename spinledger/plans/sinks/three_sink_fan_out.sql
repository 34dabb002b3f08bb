SELECT 'ledger' AS sink, player_id, count(*) AS n_entries,
       sum(net_win::DECIMAL(19, 2) - bet_amount)::DOUBLE AS net
FROM valid_rounds
WHERE copy_no = 1
GROUP BY player_id
UNION ALL
SELECT 'risk', player_id, count(*), round(sum(net_win - bet_amount), 6)
FROM last_risk_records
GROUP BY player_id
UNION ALL
SELECT 'netwin', player_id, count(DISTINCT player_game_key), round(sum(round_net), 6)
FROM keyed_rounds
GROUP BY player_id
