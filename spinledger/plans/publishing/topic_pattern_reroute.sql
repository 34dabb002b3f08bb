SELECT topic, partition_id, log_offset,
       regexp_replace(topic, '(?s)^(?:partner|trial)_(.)', 'side_\1') AS new_topic,
       sha256(msg_key) AS key_sha256, sha256(msg_value) AS value_sha256
FROM round_log
