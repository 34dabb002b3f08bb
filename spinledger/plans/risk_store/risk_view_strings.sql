SELECT store_key, origin, written_at, round_id, player_id, game_code, bet_amount, net_win,
       jackpot_win, is_free_spin, round_time
FROM (
    SELECT *, log_time AS written_at,
           if(store_key IN (SELECT store_key FROM risk_store), 'replaced', 'added') AS origin
    FROM last_risk_records
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM stored_strings ANTI JOIN last_risk_records USING (store_key)
)
