-- The valid records that don't hold their round id, with the fields that differ from the holder's.
SELECT r.partition_id, r.log_offset, r.round_id, h.held_by,
       concat_ws(',',
           if(r.player_id <> h.player_id, 'player_id', NULL),
           if(r.agent_id <> h.agent_id, 'agent_id', NULL),
           if(r.game_code <> h.game_code, 'game_code', NULL),
           if(r.bet_amount <> h.bet_amount, 'bet_amount', NULL),
           if(r.net_win <> h.net_win, 'net_win', NULL),
           if(r.currency <> h.currency, 'currency', NULL),
           if(r.balance_before <> h.balance_before, 'balance_before', NULL),
           if(r.balance_after <> h.balance_after, 'balance_after', NULL),
           if(r.is_free_spin <> h.is_free_spin, 'is_free_spin', NULL),
           if(r.jackpot_win <> h.jackpot_win, 'jackpot_win', NULL),
           if(r.round_time <> h.round_time, 'round_time', NULL)) AS differing
FROM valid_rounds r JOIN key_holders h USING (round_id)
WHERE h.held_by = 'ledger' OR r.copy_no > 1
