-- Open columns: maybe_stored
SELECT partition_id, log_offset, round_id
FROM payloads
WHERE topic = 'slot_rounds' AND round_id NOTNULL
