SELECT round_id AS key_text, * REPLACE (
    bet_amount::VARCHAR::DOUBLE AS bet_amount,
    net_win::VARCHAR::DOUBLE AS net_win,
    balance_before::VARCHAR::DOUBLE AS balance_before,
    balance_after::VARCHAR::DOUBLE AS balance_after,
    jackpot_win::VARCHAR::DOUBLE AS jackpot_win,
    strftime(round_time, '%Y-%m-%d %H:%M:%S') AS round_time)
FROM ledger_rounds
