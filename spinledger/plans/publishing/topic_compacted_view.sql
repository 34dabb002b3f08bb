SELECT topic, partition_id, log_offset, log_time, sha256(msg_key) AS key_sha256,
       sha256(msg_value) AS value_sha256
FROM round_log
WHERE msg_key NOTNULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, partition_id, msg_key)
        AND msg_value NOTNULL
