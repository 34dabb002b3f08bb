SELECT partition_id, log_offset, coalesce(fault, 'duplicate_key') AS reason,
       sha256(msg_value) AS value_sha256
FROM validated LEFT JOIN key_repeats USING (partition_id, log_offset)
WHERE topic = 'slot_rounds' AND (fault NOTNULL OR differing <> '')
