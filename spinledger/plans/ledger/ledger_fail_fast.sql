WITH records AS (
    SELECT partition_id, log_offset, coalesce(fault, if(copy_no > 1, 'duplicate_key', NULL)) AS bad
    FROM validated LEFT JOIN valid_rounds USING (partition_id, log_offset)
    WHERE topic = 'slot_rounds'
)
SELECT partition_id, halt_offset, arg_min(bad, log_offset) AS reason,
       count(*) FILTER (halt_offset ISNULL OR log_offset < halt_offset) AS n_loaded,
       count(*) FILTER (log_offset >= halt_offset) AS n_waiting
FROM (
    SELECT *, min(log_offset) FILTER (bad NOTNULL) OVER (PARTITION BY partition_id) AS halt_offset
    FROM records
)
GROUP BY ALL
