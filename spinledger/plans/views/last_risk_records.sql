-- Per usable message key of the round topic, its last record that has a payload.
SELECT *, 'risk:round:' || key_text AS store_key
FROM payloads
WHERE topic = 'slot_rounds' AND has_payload AND key_text <> ''
QUALIFY row_number() OVER (
    PARTITION BY key_text ORDER BY log_time DESC, partition_id DESC, log_offset DESC) = 1
