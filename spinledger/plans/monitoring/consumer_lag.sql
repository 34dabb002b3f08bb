WITH positions AS (
    SELECT consumer, topic, partition_id,
           arg_max_null(committed_offset, commit_seq) AS committed_offset
    FROM offset_commits
    GROUP BY ALL
), records AS (
    SELECT *, coalesce(log_offset >= committed_offset, true) AS is_unread
    FROM round_log
    JOIN (SELECT DISTINCT consumer, topic FROM offset_commits) USING (topic)
    LEFT JOIN positions USING (consumer, topic, partition_id)
)
SELECT consumer, topic, partition_id, committed_offset, max(log_offset) + 1 AS end_offset,
       end_offset - coalesce(committed_offset, min(log_offset)) AS offset_lag,
       count(*) FILTER (is_unread) AS n_unread, min(log_time) FILTER (is_unread) AS oldest_unread
FROM records
GROUP BY consumer, topic, partition_id, committed_offset
