WITH starts AS (
    SELECT topic, partition_id, min(log_offset) AS start_offset
    FROM round_log
    WHERE log_time >= (SELECT max(log_time) - INTERVAL 24 HOUR FROM round_log)
    GROUP BY ALL
)
SELECT topic, partition_id, start_offset, max(log_offset) AS last_offset, count(*) AS n_records,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM round_log JOIN starts USING (topic, partition_id)
WHERE log_offset >= start_offset
GROUP BY ALL
