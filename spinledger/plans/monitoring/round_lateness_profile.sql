WITH delays AS (
    SELECT topic, date_trunc('hour', log_time) AS log_hour,
           CASE WHEN strftime(try_cast(round_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = round_time
                     AND length(round_time) = 19 AND round_time >= '0001'
                THEN try_cast(round_time AS TIMESTAMP) END AS played,
           date_diff('second', played, date_trunc('second', log_time)) AS delay,
           CASE WHEN delay < 0 THEN 'ahead' WHEN delay < 60 THEN 'under_minute'
                WHEN delay < 3600 THEN 'under_hour' WHEN delay < 86400 THEN 'under_day'
                ELSE 'older' END AS band
    FROM payloads
)
SELECT topic, log_hour, band, count(*) AS n_records, max(delay) AS max_delay_s,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, log_hour) AS hour_share
FROM delays
WHERE played NOTNULL
GROUP BY topic, log_hour, band
