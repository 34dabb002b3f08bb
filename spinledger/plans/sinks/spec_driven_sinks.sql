WITH offered AS (
    SELECT *, coalesce(json_type(payload, 'bet_amount'), 'NULL') AS bet_kind,
           len(list_intersect(json_keys(payload), [
               'round_id', 'player_id', 'game_code', 'bet_amount', 'net_win', 'jackpot_win',
               'is_free_spin', 'round_time']))::INTEGER AS n_fields
    FROM payloads
    WHERE topic = 'slot_rounds' AND has_payload AND key_text <> ''
), accepted AS (
    SELECT 'risk' AS spec_name, 'risk:round:' || key_text AS entry_key, * FROM offered
    UNION ALL
    SELECT 'cast', 'risk:cast:' || key_text, * REPLACE (
        if(bet_kind = 'VARCHAR', try_cast(payload ->> 'bet_amount' AS DOUBLE), bet_amount)
            AS bet_amount)
    FROM offered
    WHERE bet_kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
       OR bet_kind = 'VARCHAR' AND regexp_full_match(payload ->> 'bet_amount', '-?[0-9]+([.][0-9]+)?')
)
SELECT 'ledger' AS spec_name, round_id AS entry_key, 12 AS n_fields, player_id, game_code,
       bet_amount::DOUBLE AS bet_amount, net_win::DOUBLE AS net_win
FROM valid_rounds
WHERE copy_no = 1
UNION ALL
SELECT spec_name, entry_key, n_fields, player_id, game_code, bet_amount, net_win
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY entry_key ORDER BY log_time DESC, partition_id DESC, log_offset DESC) = 1
