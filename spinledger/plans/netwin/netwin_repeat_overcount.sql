SELECT player_game_key, count(*) AS n_records, count(*) FILTER (is_repeat) AS n_repeats,
       round(sum(round_net), 6) AS net_all,
       round(coalesce(sum(round_net) FILTER (NOT is_repeat), 0), 6) AS net_once
FROM (
    SELECT *, round_id NOTNULL AND row_number() OVER (
               PARTITION BY round_id ORDER BY log_time, partition_id, log_offset) > 1 AS is_repeat
    FROM keyed_rounds
)
GROUP BY player_game_key
HAVING n_repeats > 0
