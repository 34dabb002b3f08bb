WITH sightings AS (
    SELECT topic, log_time, '$' AS json_path,
           coalesce(json_type(doc), if(msg_value ISNULL, 'absent', 'malformed')) AS kind
    FROM messages
    UNION ALL
    SELECT topic, log_time, '$.' || unnest(json_keys(doc)), unnest(json_type(doc, '$.*'))
    FROM messages
    WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT topic, log_time, '$.payload.' || unnest(json_keys(doc, '$.payload')),
           unnest(json_type(doc, '$.payload.*'))
    FROM messages
    WHERE json_type(doc, '$.payload') = 'OBJECT'
)
SELECT topic, json_path,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_kind,
       count(*) AS n_records, min(log_time) AS first_seen, max(log_time) AS last_seen
FROM sightings
GROUP BY ALL
