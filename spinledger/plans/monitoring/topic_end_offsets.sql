SELECT topic, partition_id, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset,
       count(*) AS n_records, count(*) - count(msg_value) AS n_tombstones,
       max(log_time) AS last_time
FROM round_log
GROUP BY ALL
