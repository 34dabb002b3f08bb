-- Each record with the round fields of its payload, each null unless it has its wire type.
SELECT *,
       coalesce(json_type(payload) = 'OBJECT', false) AS has_payload,
       CASE WHEN json_type(payload, 'round_id') = 'VARCHAR'
            THEN payload ->> 'round_id' END AS round_id,
       CASE WHEN json_type(payload, 'player_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> 'player_id' AS BIGINT) END AS player_id,
       CASE WHEN json_type(payload, 'agent_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> 'agent_id' AS BIGINT) END AS agent_id,
       CASE WHEN json_type(payload, 'game_code') = 'VARCHAR'
            THEN payload ->> 'game_code' END AS game_code,
       CASE WHEN json_type(payload, 'bet_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(payload ->> 'bet_amount' AS DOUBLE))
            THEN try_cast(payload ->> 'bet_amount' AS DOUBLE) END AS bet_amount,
       CASE WHEN json_type(payload, 'net_win') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(payload ->> 'net_win' AS DOUBLE))
            THEN try_cast(payload ->> 'net_win' AS DOUBLE) END AS net_win,
       CASE WHEN json_type(payload, 'currency') = 'VARCHAR'
            THEN payload ->> 'currency' END AS currency,
       CASE WHEN json_type(payload, 'balance_before') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(payload ->> 'balance_before' AS DOUBLE))
            THEN try_cast(payload ->> 'balance_before' AS DOUBLE) END AS balance_before,
       CASE WHEN json_type(payload, 'balance_after') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(payload ->> 'balance_after' AS DOUBLE))
            THEN try_cast(payload ->> 'balance_after' AS DOUBLE) END AS balance_after,
       CASE WHEN json_type(payload, 'is_free_spin') = 'BOOLEAN'
            THEN try_cast(payload ->> 'is_free_spin' AS BOOLEAN) END AS is_free_spin,
       CASE WHEN json_type(payload, 'jackpot_win') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND isfinite(try_cast(payload ->> 'jackpot_win' AS DOUBLE))
            THEN try_cast(payload ->> 'jackpot_win' AS DOUBLE) END AS jackpot_win,
       CASE WHEN json_type(payload, 'round_time') = 'VARCHAR'
            THEN payload ->> 'round_time' END AS round_time
FROM (SELECT *, doc -> '$.payload' AS payload FROM messages)
