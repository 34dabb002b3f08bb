WITH ledger AS (
    SELECT game_code, try_cast(net_win::VARCHAR AS DECIMAL(18, 2)) AS payout,
           try_cast(bet_amount::VARCHAR AS DECIMAL(18, 2)) AS bet
    FROM sendable_rounds
    WHERE length(round_id) <= 64 AND length(game_code) <= 32 AND length(currency) <= 10
          AND greatest(abs(bet_amount), abs(net_win), abs(balance_before), abs(balance_after),
                       abs(jackpot_win)) < 1e16
          AND CASE WHEN strftime(try_cast(round_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
              = round_time
                    AND length(round_time) = 19 AND round_time >= '0001'
               THEN try_cast(round_time AS TIMESTAMP) END NOTNULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY round_id)
), risk AS (
    SELECT arg_max(game_code, row_seq) AS game_code, round_id AS entry
    FROM sendable_rounds
    WHERE round_id <> ''
    GROUP BY round_id
), totals AS (
    SELECT game_code, round(sum(net_win - bet_amount), 6) AS total
    FROM sendable_rounds
    GROUP BY game_code, player_id
)
SELECT game_code, count(row_seq) AS n_published, count(bet) AS n_ledger,
       coalesce(sum(payout) - sum(bet), 0) AS ledger_net, count(entry) AS n_risk,
       count(total) AS n_totals, count(*) FILTER (total > 0) AS n_ahead
FROM (
    SELECT game_code, row_seq FROM sendable_rounds
    UNION ALL BY NAME FROM ledger UNION ALL BY NAME FROM risk UNION ALL BY NAME FROM totals
)
GROUP BY game_code
