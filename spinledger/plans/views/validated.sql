-- Each record with its first fault and its ledger values.
SELECT *,
       CASE
           WHEN error NOTNULL THEN error
           WHEN length(round_id) > 64 OR length(game_code) > 32 OR length(currency) > 10
               THEN 'too_long'
           WHEN bet_amount ISNULL OR net_win ISNULL OR balance_before ISNULL OR balance_after ISNULL
                OR jackpot_win ISNULL OR round_time ISNULL THEN 'bad_cast'
       END AS fault
FROM (
    SELECT * REPLACE (
        try_cast(bet_amount::VARCHAR AS DECIMAL(18, 2)) AS bet_amount,
        try_cast(net_win::VARCHAR AS DECIMAL(18, 2)) AS net_win,
        try_cast(balance_before::VARCHAR AS DECIMAL(18, 2)) AS balance_before,
        try_cast(balance_after::VARCHAR AS DECIMAL(18, 2)) AS balance_after,
        coalesce(is_free_spin, false) AS is_free_spin,
        try_cast(coalesce(jackpot_win, 0)::VARCHAR AS DECIMAL(18, 2)) AS jackpot_win,
        CASE WHEN strftime(try_cast(round_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = round_time
                  AND length(round_time) = 19 AND round_time >= '0001'
             THEN try_cast(round_time AS TIMESTAMP) END AS round_time)
    FROM decoded
)
