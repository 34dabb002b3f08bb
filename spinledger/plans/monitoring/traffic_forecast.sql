-- Open columns: forecast_rounds
WITH test_week AS (
    SELECT max(round_time)::DATE - INTERVAL 6 DAY AS start FROM ledger_rounds
), hours AS (
    SELECT game_code, unnest(range(start, start + INTERVAL 7 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT game_code, start FROM ledger_rounds JOIN test_week ON round_time < start)
)
SELECT game_code, hour_start, count(round_id) AS actual_rounds
FROM hours
LEFT JOIN (SELECT *, date_trunc('hour', round_time) AS hour_start FROM ledger_rounds)
    USING (game_code, hour_start)
GROUP BY ALL
