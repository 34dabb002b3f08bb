-- Open columns: day_players, week_players, total_players
SELECT game_code, round_time::DATE AS round_day, count(*) AS n_rounds
FROM ledger_rounds GROUP BY ALL
