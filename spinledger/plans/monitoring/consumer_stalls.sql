WITH runs AS (
    SELECT min(commit_seq) AS first_commit_seq, consumer, topic, partition_id, committed_offset,
           min(committed_at) AS started_at, max(committed_at) AS ended_at, count(*) AS n_commits
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY consumer, topic, partition_id ORDER BY commit_seq)
               - row_number() OVER (PARTITION BY consumer, topic, partition_id, committed_offset
                                    ORDER BY commit_seq) AS island
        FROM offset_commits
        WHERE committed_offset NOTNULL
    )
    GROUP BY consumer, topic, partition_id, committed_offset, island
    HAVING ended_at >= started_at + INTERVAL 30 MINUTE
)
SELECT runs.*, count(*) AS n_waiting
FROM runs JOIN round_log USING (topic, partition_id)
WHERE log_offset >= committed_offset AND log_time <= ended_at
GROUP BY ALL
HAVING max(ended_at) >= min(log_time) + INTERVAL 30 MINUTE
