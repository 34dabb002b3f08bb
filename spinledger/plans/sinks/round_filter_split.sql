SELECT row_seq,
       CASE WHEN isfinite(jackpot_win) AND jackpot_win > 0
                 OR isfinite(bet_amount) AND isfinite(net_win) AND bet_amount > 0
                    AND net_win >= 5 * bet_amount THEN 'big_wins'
            ELSE 'others' END AS feed,
       round_id, player_id
FROM settled_rounds
