SELECT topic, partition_id, lag(log_offset) OVER by_offset + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - lag(log_offset) OVER by_offset - 1 AS n_missing,
       lag(log_time) OVER by_offset AS time_before, log_time AS time_after
FROM round_log
WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY log_offset)
QUALIFY n_missing > 0
