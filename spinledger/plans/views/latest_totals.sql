-- The changelog of totals read as a table.
SELECT player_game_key, total, change_seq
FROM usable_changes
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY player_game_key) AND total NOTNULL
