-- The source rows that can become messages.
SELECT * EXCLUDE (saved_at)
FROM settled_rounds
WHERE COLUMNS(*) NOTNULL AND isfinite(bet_amount) AND isfinite(net_win) AND isfinite(balance_before)
      AND isfinite(balance_after) AND isfinite(jackpot_win)
