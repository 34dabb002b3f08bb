WITH kept AS (
    SELECT *, changed_at::DATE AS changed_on
    FROM usable_changes WHERE contains(player_game_key, '_')
), standing AS (
    SELECT as_of_day, player_game_key, arg_max_null(total, change_seq) AS total
    FROM (SELECT DISTINCT changed_on AS as_of_day FROM kept) JOIN kept ON changed_on <= as_of_day
    GROUP BY ALL
)
SELECT as_of_day, substr(player_game_key, instr(player_game_key, '_') + 1) AS game_code,
       count(*) AS n_keys, count(*) FILTER (total > 0) AS n_ahead, round(sum(total), 6) AS net_total
FROM standing
WHERE total NOTNULL
GROUP BY ALL
