SELECT column_no, column_name, data_type, max_length, true AS is_required,
       column_name = 'round_id' AS is_key, default_text,
       (SELECT count(*) FROM ledger_rounds) AS n_rows
FROM (VALUES
    (1, 'round_id', 'string', 64, NULL),
    (2, 'player_id', 'bigint', NULL, NULL),
    (3, 'agent_id', 'bigint', NULL, NULL),
    (4, 'game_code', 'string', 32, NULL),
    (5, 'bet_amount', 'decimal(18,2)', NULL, NULL),
    (6, 'net_win', 'decimal(18,2)', NULL, NULL),
    (7, 'currency', 'string', 10, NULL),
    (8, 'balance_before', 'decimal(18,2)', NULL, NULL),
    (9, 'balance_after', 'decimal(18,2)', NULL, NULL),
    (10, 'is_free_spin', 'boolean', NULL, 'false'),
    (11, 'jackpot_win', 'decimal(18,2)', NULL, '0'),
    (12, 'round_time', 'timestamp_ntz', NULL, NULL)
) AS described (column_no, column_name, data_type, max_length, default_text)
