WITH reach AS (
    SELECT DISTINCT consumer, topic, partition_id, committed_offset,
           min(committed_at) OVER (
               PARTITION BY consumer, topic, partition_id ORDER BY committed_offset DESC) AS done_at
    FROM offset_commits
    WHERE committed_offset NOTNULL
), due AS (
    FROM round_log JOIN (SELECT DISTINCT consumer, topic FROM offset_commits) USING (topic)
), delays AS (
    SELECT due.*, epoch_us(done_at) - epoch_us(log_time) AS delay
    FROM due ASOF LEFT JOIN reach
        ON due.consumer = reach.consumer AND due.topic = reach.topic
           AND due.partition_id = reach.partition_id AND log_offset < committed_offset
)
SELECT consumer, topic, date_trunc('hour', log_time) AS log_hour, count(*) AS n_records,
       count(*) - count(delay) AS n_pending, avg(delay) / 1e6 AS mean_delay_s,
       max(delay) / 1e6 AS max_delay_s
FROM delays
GROUP BY ALL
