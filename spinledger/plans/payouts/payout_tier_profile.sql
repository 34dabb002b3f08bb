WITH tiers AS (
    SELECT game_code, unnest(['loss', 'small', 'free_spin', 'big', 'jackpot']) AS tier,
           unnest([0.65, 0.25, 0.07, 0.029, 0.001]::DOUBLE[]) AS expected_share
    FROM (SELECT DISTINCT game_code FROM ledger_rounds)
)
SELECT game_code, tier, count(round_id) AS n_rounds, coalesce(sum(net_win), 0) AS payout_total,
       count(round_id) / sum(count(round_id)) OVER (PARTITION BY game_code) AS observed_share,
       expected_share
FROM tiers LEFT JOIN tiered_rounds USING (game_code, tier)
GROUP BY game_code, tier, expected_share
