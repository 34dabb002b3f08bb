SELECT key_pattern, store_key, if(hash_value ISNULL, 'string', 'hash') AS value_kind, written_at
FROM risk_store
JOIN (VALUES
    ('risk:round:*', 'risk:round:.*'),
    ('risk:round:R-?-*', 'risk:round:R-.-.*'),
    ('risk:round:R-[12]3-*', 'risk:round:R-[12]3-.*'),
    ('*:player_*', '.*:player_.*')
) AS patterns (key_pattern, regex) ON regexp_full_match(store_key, regex, 's')
