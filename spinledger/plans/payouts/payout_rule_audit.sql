WITH ranges AS (
    SELECT *, bet_amount::DECIMAL(30, 2) AS bet,
           CASE tier WHEN 'small' THEN 0.2 * bet WHEN 'free_spin' THEN bet WHEN 'big' THEN 5 * bet
                     WHEN 'jackpot' THEN 500 END AS low,
           CASE tier WHEN 'small' THEN 2 * bet WHEN 'free_spin' THEN 4 * bet
                     WHEN 'big' THEN 50 * bet
                     WHEN 'jackpot' THEN 10000 END AS high
    FROM tiered_rounds
)
FROM (
    SELECT round_id,
           unnest([
               if(bet NOT BETWEEN 1 AND 100, 'bet_range', NULL),
               if(jackpot_win NOT IN (0, net_win), 'jackpot_amount', NULL),
               if(bet > 0 AND net_win NOT BETWEEN low - 0.30 AND high + 0.30, 'payout_range', NULL)
           ]) AS rule_name,
           tier, bet_amount, net_win
    FROM ranges
)
WHERE rule_name NOTNULL
