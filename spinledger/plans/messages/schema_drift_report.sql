WITH declarations AS (
    SELECT topic, log_time,
           [{'name': entry ->> 'field', 'type': entry ->> 'type'}
            FOR entry IN json_extract(doc, '$.schema.fields[*]')
            IF json_type(entry, 'field') = 'VARCHAR' AND json_type(entry, 'type') = 'VARCHAR']
               AS declared,
           [entry.name FOR entry IN declared] AS names,
           MAP {'round_id': 'string', 'player_id': 'int64', 'agent_id': 'int64',
                'game_code': 'string', 'bet_amount': 'double', 'net_win': 'double',
                'currency': 'string', 'balance_before': 'double', 'balance_after': 'double',
                'is_free_spin': 'boolean', 'jackpot_win': 'double', 'round_time': 'string'
           } AS wire_types
    FROM messages
    WHERE json_type(doc, '$.schema.fields') = 'ARRAY'
), lists AS (
    SELECT topic, log_time, [e.name || ':' || e.type FOR e IN declared] AS signature,
           [name FOR name IN map_keys(wire_types) IF name NOT IN names] AS missing_fields,
           [name FOR name IN names IF wire_types[name] ISNULL] AS added_fields,
           [e.name FOR e IN declared IF wire_types[e.name] <> e.type] AS retyped_fields
    FROM declarations
)
SELECT topic, signature, count(*) AS n_records, min(log_time) AS first_seen,
       max(log_time) AS last_seen, missing_fields, added_fields, retyped_fields
FROM (
    SELECT topic, log_time,
           array_to_string(list_sort(list_distinct(COLUMNS('signature|_fields'))), ',')
    FROM lists
)
GROUP BY ALL
