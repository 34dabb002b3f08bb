WITH stretches AS (
    SELECT *, count(*) FILTER (jackpot_win > 0) OVER (
               PARTITION BY game_code ORDER BY round_time DESC, round_id DESC) AS stretch
    FROM ledger_rounds
), jackpots AS (
    SELECT *, count(*) OVER same AS n_rounds, sum(bet_amount) OVER same AS bet_total
    FROM stretches
    WINDOW same AS (PARTITION BY game_code, stretch)
    QUALIFY jackpot_win > 0
)
SELECT round_id, game_code, player_id, jackpot_win, n_rounds, bet_total,
       date_diff('second', lag(round_time) OVER (PARTITION BY game_code ORDER BY stretch DESC),
                 round_time) AS seconds_since
FROM jackpots
