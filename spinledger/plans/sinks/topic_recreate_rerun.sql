WITH last_day AS (
    SELECT max(log_time)::DATE AS day FROM round_log WHERE topic = 'slot_rounds'
), risk_records AS (
    SELECT *, unnest(if(log_time < (FROM last_day), [1, 2], [2])) AS run_no
    FROM payloads
    WHERE topic = 'slot_rounds' AND has_payload AND key_text <> ''
)
SELECT run_no, 'ledger' AS sink, player_id, count(*) AS n_entries,
       sum(net_win::DECIMAL(19, 2) - bet_amount)::DOUBLE AS net
FROM (SELECT *, unnest(if(log_time < (FROM last_day), [1, 2], [2])) AS run_no FROM valid_rounds)
WHERE copy_no = 1
GROUP BY run_no, player_id
UNION ALL
SELECT run_no, 'risk', player_id, count(*), round(sum(net_win - bet_amount), 6)
FROM (
    SELECT * FROM risk_records
    QUALIFY row_number() OVER (
        PARTITION BY run_no, key_text ORDER BY log_time DESC, partition_id DESC, log_offset DESC) = 1
)
GROUP BY run_no, player_id
UNION ALL
SELECT run_no, 'netwin', player_id, count(DISTINCT player_game_key), round(sum(round_net), 6)
FROM (SELECT *, if(log_time < (FROM last_day), 1, 2) AS run_no FROM keyed_rounds)
GROUP BY run_no, player_id
