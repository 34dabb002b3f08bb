SELECT 'risk:round:' || key_text AS store_key,
       list_sum([player_id NOTNULL, game_code NOTNULL, bet_amount NOTNULL, net_win NOTNULL,
                 jackpot_win NOTNULL, is_free_spin NOTNULL, round_time NOTNULL])::INT AS n_fields,
       player_id, game_code, bet_amount, net_win, jackpot_win, is_free_spin, round_time
FROM payloads
WHERE topic = 'slot_rounds' AND key_text <> '' AND n_fields > 0
QUALIFY row_number() OVER (
    PARTITION BY key_text ORDER BY log_time DESC, partition_id DESC, log_offset DESC) = 1
