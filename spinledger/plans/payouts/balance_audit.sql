SELECT 'ledger_rounds' AS source_table, round_id AS row_ref, player_id, exact::DOUBLE AS residual
FROM (
    SELECT *, balance_after::DECIMAL(30, 2) - balance_before + bet_amount - net_win AS exact
    FROM ledger_rounds
)
WHERE abs(exact) > 0.02
UNION ALL
SELECT 'settled_rounds', row_seq::VARCHAR, player_id,
       balance_after - ((balance_before - bet_amount) + net_win) AS residual
FROM settled_rounds
WHERE isfinite(balance_after) AND isfinite(balance_before) AND isfinite(bet_amount)
      AND isfinite(net_win) AND abs(residual) > 1e-6
