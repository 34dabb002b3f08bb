-- The ledger's rounds with their payout tier.
SELECT *,
       CASE WHEN jackpot_win > 0 THEN 'jackpot' WHEN is_free_spin THEN 'free_spin'
            WHEN net_win = 0 THEN 'loss'
            WHEN net_win < 3.5 * bet_amount::DECIMAL(30, 2) THEN 'small'
            ELSE 'big' END AS tier
FROM ledger_rounds
