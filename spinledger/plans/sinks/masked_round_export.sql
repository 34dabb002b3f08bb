SELECT row_seq, '***' AS round_id, 0::BIGINT AS player_id, game_code, bet_amount AS stake,
       net_win AS payout, currency, 0::DOUBLE AS balance_before, 0::DOUBLE AS balance_after,
       is_free_spin, jackpot_win, round_time
FROM settled_rounds
