WITH commits AS (
    SELECT partition_id, arg_max_null(committed_offset, commit_seq) AS committed_offset
    FROM offset_commits
    WHERE consumer = 'ledger_sink' AND topic = 'slot_rounds'
    GROUP BY ALL
), records AS (
    SELECT *, coalesce(committed_offset, min(log_offset) OVER (PARTITION BY partition_id))
               AS resume_offset
    FROM validated LEFT JOIN commits USING (partition_id)
    WHERE topic = 'slot_rounds'
), outcomes AS (
    SELECT *, CASE
        WHEN log_offset < resume_offset THEN 'unread'
        WHEN fault NOTNULL THEN 'invalid'
        WHEN round_id IN (SELECT round_id FROM ledger_rounds)
             OR count(*) FILTER (fault ISNULL AND log_offset >= resume_offset) OVER (
                 PARTITION BY round_id ORDER BY log_time, partition_id, log_offset) > 1
                     THEN 'skipped'
        ELSE 'inserted' END AS outcome
    FROM records
)
SELECT partition_id, resume_offset, count(*) FILTER (outcome = 'invalid') AS n_invalid,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'inserted') AS n_inserted,
       greatest(max(log_offset) + 1, resume_offset) AS next_offset
FROM outcomes
GROUP BY partition_id, resume_offset
