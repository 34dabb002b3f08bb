WITH totals AS (
    SELECT game_code, player_id, sum(net_win::DECIMAL(19, 2) - bet_amount) AS net_total,
           count(*) AS n_rounds, max(net_win) AS best_payout
    FROM ledger_rounds
    GROUP BY ALL
)
SELECT game_code,
       (row_number() OVER (PARTITION BY game_code ORDER BY net_total DESC, player_id))::INT
           AS place,
       player_id, net_total, n_rounds, best_payout
FROM totals
WHERE net_total > 0
QUALIFY place <= 10
