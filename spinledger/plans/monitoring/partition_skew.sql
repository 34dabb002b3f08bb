SELECT topic, partition_id, count(*) AS n_records, count(DISTINCT msg_key) AS n_keys,
       count(*) - count(msg_key) AS n_null_keys, max(key_records) AS top_key_records,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS ratio_to_mean
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_id, msg_key) AS key_records
    FROM round_log
)
GROUP BY topic, partition_id
