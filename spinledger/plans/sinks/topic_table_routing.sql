SELECT topic AS table_name, round_time::DATE AS round_day, count(*) AS n_rounds,
       sum(bet_amount) AS bet_total, sum(net_win) AS payout_total
FROM (
    FROM validated
    WHERE fault ISNULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, round_id ORDER BY log_time, partition_id, log_offset) = 1
)
GROUP BY ALL
