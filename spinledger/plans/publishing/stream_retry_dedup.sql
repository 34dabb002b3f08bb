SELECT partition_id, log_offset, round_id, log_time
FROM payloads
WHERE topic = 'slot_rounds' AND round_id NOTNULL
QUALIFY coalesce(
    log_time > INTERVAL 10 MINUTE + lag(log_time) OVER (
        PARTITION BY round_id ORDER BY log_time, partition_id, log_offset),
    true)
