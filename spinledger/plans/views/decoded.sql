-- Each record with the first error that keeps it from being decoded strictly.
SELECT * EXCLUDE (wire_types, required, declared, is_typed, kinds),
       CASE
           WHEN msg_value IS NULL THEN 'tombstone'
           WHEN doc IS NULL THEN 'malformed_json'
           WHEN NOT has_payload OR json_type(doc, '$.schema') IS DISTINCT FROM 'OBJECT'
               THEN 'missing_envelope'
           WHEN NOT list_has_all([entry ->> 'field' FOR entry IN declared], required)
                OR list_bool_or([wire_types[entry ->> 'field'] <> coalesce(entry ->> 'type', '')
                                 FOR entry IN declared]) THEN 'schema_mismatch'
           WHEN list_bool_or([kinds[i] <> 'NULL' AND NOT is_typed[i] FOR i IN range(1, 13)])
               THEN 'type_mismatch'
           WHEN list_contains(kinds, 'NULL') OR NOT list_has_all(json_keys(payload), required)
               THEN 'required_field'
       END AS error
FROM (
    SELECT *,
           MAP {'round_id': 'string', 'player_id': 'int64', 'agent_id': 'int64',
                'game_code': 'string', 'bet_amount': 'double', 'net_win': 'double',
                'currency': 'string', 'balance_before': 'double', 'balance_after': 'double',
                'is_free_spin': 'boolean', 'jackpot_win': 'double', 'round_time': 'string'
           } AS wire_types,
           [name FOR name IN map_keys(wire_types) IF name NOT IN ('is_free_spin', 'jackpot_win')]
               AS required,
           json_extract(doc, '$.schema.fields[*]') AS declared,
           [json_type(payload, '$.' || name) FOR name IN map_keys(wire_types)] AS kinds,
           [round_id NOTNULL, player_id NOTNULL, agent_id NOTNULL, game_code NOTNULL,
            bet_amount NOTNULL, net_win NOTNULL, currency NOTNULL, balance_before NOTNULL,
            balance_after NOTNULL, is_free_spin NOTNULL, jackpot_win NOTNULL, round_time NOTNULL]
               AS is_typed
    FROM payloads
)
