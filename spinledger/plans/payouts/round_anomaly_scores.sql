-- Open columns: stake_surprise, payout_surprise, pace_surprise, anomaly_score, main_cause
SELECT partition_id, log_offset, round_id, player_id, game_code, round_time, bet_amount, net_win
FROM valid_rounds
