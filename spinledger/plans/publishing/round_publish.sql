-- Open columns: partition_id, log_offset
SELECT round_id AS key_text, 'SlotRound' AS schema_name,
       'round_id:string,player_id:int64,agent_id:int64,game_code:string,bet_amount:double,'
       || 'net_win:double,currency:string,balance_before:double,balance_after:double,'
       || 'is_free_spin:boolean,jackpot_win:double,round_time:string' AS declared,
       * EXCLUDE (row_seq)
FROM sendable_rounds
