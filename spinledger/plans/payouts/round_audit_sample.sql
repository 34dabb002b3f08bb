SELECT round_id, game_code, outcome, count(*) OVER stratum AS stratum_rounds,
       stratum_rounds / least(stratum_rounds, 25) AS weight
FROM (
    SELECT *, CASE WHEN jackpot_win > 0 THEN 'jackpot'
              WHEN net_win > 0 THEN 'paid' ELSE 'unpaid' END
               AS outcome
    FROM ledger_rounds
)
WINDOW stratum AS (PARTITION BY game_code, outcome)
QUALIFY row_number() OVER (stratum ORDER BY sha256(round_id)) <= 25
