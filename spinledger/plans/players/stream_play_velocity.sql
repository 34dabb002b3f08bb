WITH plays AS (
    SELECT player_id, round_id,
           CASE WHEN strftime(try_cast(round_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = round_time
                     AND length(round_time) = 19 AND round_time >= '0001'
                THEN try_cast(round_time AS TIMESTAMP) END AS played,
           time_bucket(INTERVAL 30 SECOND, played) - to_seconds(unnest([0, 30])) AS window_start
    FROM payloads
    WHERE topic = 'slot_rounds' AND player_id NOTNULL AND round_id NOTNULL
)
SELECT player_id, window_start, count(DISTINCT round_id) AS n_rounds, min(played) AS first_time,
       max(played) AS last_time
FROM plays
WHERE played NOTNULL
GROUP BY player_id, window_start
HAVING n_rounds >= 15
