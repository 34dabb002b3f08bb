WITH accepted AS (
    SELECT *, coalesce(payload ->> 'device_kind', 'unknown') AS device_kind
    FROM validated ANTI JOIN ledger_rounds USING (round_id)
    WHERE topic = 'slot_rounds' AND fault ISNULL
          AND coalesce(json_type(payload, 'device_kind'), 'VARCHAR') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY log_time, partition_id, log_offset)
        = 1
)
SELECT round_id, player_id, agent_id, game_code, device_kind, bet_amount, net_win, currency,
       balance_before, balance_after, is_free_spin, jackpot_win, round_time
FROM (SELECT *, 'unknown' AS device_kind FROM ledger_rounds UNION ALL BY NAME FROM accepted)
