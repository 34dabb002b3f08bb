SELECT partition_id, log_offset,
       CASE WHEN msg_key ISNULL THEN 'null_key' WHEN key_text ISNULL THEN 'not_utf8'
            WHEN key_text = '' THEN 'empty_key' WHEN round_id <> key_text THEN 'differs'
       END AS finding,
       key_text, round_id
FROM payloads
WHERE topic = 'slot_rounds' AND finding NOTNULL
