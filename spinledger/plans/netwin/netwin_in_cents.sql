SELECT player_game_key, count(*) AS n_records, sum(payout) - sum(bet) AS net_cents,
       round(sum(round_net), 6) AS net_raw,
       count(*) FILTER (bet::DOUBLE <> bet_amount OR payout::DOUBLE <> net_win) AS n_rounded
FROM (
    SELECT *, try_cast(bet_amount::VARCHAR AS DECIMAL(18, 2)) AS bet,
           try_cast(net_win::VARCHAR AS DECIMAL(18, 2)) AS payout
    FROM keyed_rounds
    WHERE abs(bet_amount) < 1e16 AND abs(net_win) < 1e16
)
GROUP BY ALL
