WITH positions AS (
    SELECT * FROM offset_commits
    QUALIFY commit_seq = max(commit_seq) OVER (PARTITION BY consumer, topic, partition_id)
), judged AS (
    SELECT *, log_time + INTERVAL 24 HOUR > (SELECT max(log_time) FROM round_log) OR EXISTS (
               SELECT consumer FROM positions reader
               WHERE reader.topic = record.topic
               GROUP BY consumer
               HAVING NOT coalesce(bool_or(reader.partition_id = record.partition_id
                                           AND committed_offset > log_offset), false)
           ) AS is_needed
    FROM round_log record
), kept AS (
    SELECT *, bool_or(is_needed) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS stays
    FROM judged
)
SELECT topic, partition_id, count(*) FILTER (NOT stays) AS n_removed,
       count(*) FILTER (stays) AS n_kept,
       coalesce(sum(octet_length(msg_value)) FILTER (stays), 0)::BIGINT AS kept_bytes,
       coalesce(min(log_offset) FILTER (stays), max(log_offset) + 1) AS start_offset,
       max(log_offset) + 1 AS end_offset
FROM kept
GROUP BY topic, partition_id
