WITH converted AS (
    SELECT row_seq,
           try_cast(bet_amount::VARCHAR AS DECIMAL(18, 2)) AS bet_amount,
           try_cast(net_win::VARCHAR AS DECIMAL(18, 2)) AS net_win,
           try_cast(balance_before::VARCHAR AS DECIMAL(18, 2)) AS balance_before,
           try_cast(balance_after::VARCHAR AS DECIMAL(18, 2)) AS balance_after,
           try_cast(jackpot_win::VARCHAR AS DECIMAL(18, 2)) AS jackpot_win,
           CASE WHEN strftime(try_cast(round_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = round_time
                     AND length(round_time) = 19 AND round_time >= '0001'
                THEN try_cast(round_time AS TIMESTAMP) END AS round_time
    FROM settled_rounds
)
SELECT c.*,
       concat_ws(',',
           if(s.bet_amount NOTNULL AND c.bet_amount ISNULL, 'bet_amount', NULL),
           if(s.net_win NOTNULL AND c.net_win ISNULL, 'net_win', NULL),
           if(s.balance_before NOTNULL AND c.balance_before ISNULL, 'balance_before', NULL),
           if(s.balance_after NOTNULL AND c.balance_after ISNULL, 'balance_after', NULL),
           if(s.jackpot_win NOTNULL AND c.jackpot_win ISNULL, 'jackpot_win', NULL),
           if(s.round_time NOTNULL AND c.round_time ISNULL, 'round_time', NULL)) AS bad_fields
FROM converted c JOIN settled_rounds s USING (row_seq)
