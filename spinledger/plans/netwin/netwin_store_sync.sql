SELECT player_game_key, total AS net_win, change_seq FROM latest_totals
