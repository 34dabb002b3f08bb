-- Open columns: multiple
SELECT game_code, unnest([500, 900, 990, 999]) AS permille, count(*) AS n_rounds
FROM ledger_rounds
WHERE bet_amount > 0 AND net_win > 0
GROUP BY game_code
