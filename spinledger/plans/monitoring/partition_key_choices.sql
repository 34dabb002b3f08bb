WITH cells AS (
    FROM (
        SELECT round_id, player_id::VARCHAR AS player_id, player_game_key,
               agent_id::VARCHAR AS agent_id, game_code
        FROM keyed_rounds
    )
    UNPIVOT (text FOR key_field IN (*))
), choices AS (
    SELECT key_field, sum(n)::BIGINT AS n_records, count(*) AS n_keys, max(n) AS top_key_records,
           ceil(n_records / top_key_records)::BIGINT AS useful_partitions,
           unnest([6, 12, 24]) AS n_partitions
    FROM (SELECT key_field, text, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY key_field
)
SELECT *, greatest(1, top_key_records * n_partitions / n_records) AS least_skew FROM choices
