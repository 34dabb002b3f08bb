WITH counts AS (
    SELECT topic, date_trunc('hour', log_time) AS log_hour, fault, count(*) AS n
    FROM validated
    GROUP BY ALL
)
SELECT topic, log_hour, sum(n)::BIGINT AS n_records,
       sum(if(fault ISNULL, 0, n))::BIGINT AS n_faulty,
       n_faulty / n_records AS fault_share,
       first(fault ORDER BY n DESC, fault) FILTER (fault NOTNULL) AS top_fault
FROM counts
GROUP BY topic, log_hour
