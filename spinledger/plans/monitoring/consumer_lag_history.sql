WITH ends AS (
    SELECT DISTINCT topic, partition_id, log_time AS committed_at,
           max(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_time) + 1
               AS end_offset
    FROM round_log
)
SELECT commit_seq, consumer, topic, partition_id, end_offset,
       end_offset - committed_offset AS offset_lag,
       greatest(0, lag(committed_offset) OVER by_commit - committed_offset) AS rewound_by
FROM offset_commits ASOF LEFT JOIN ends USING (topic, partition_id, committed_at)
WHERE committed_offset NOTNULL
WINDOW by_commit AS (PARTITION BY consumer, topic, partition_id ORDER BY commit_seq)
