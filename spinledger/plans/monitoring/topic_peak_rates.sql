WITH sized AS (
    SELECT topic, log_time,
           coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size
    FROM round_log
), rates AS (
    SELECT *, count(*) OVER same_second AS records, sum(size) OVER same_second AS bytes
    FROM sized
    WINDOW same_second AS (PARTITION BY topic, date_trunc('second', log_time))
)
SELECT topic, date_trunc('hour', log_time) AS log_hour, count(*) AS n_records,
       count(*) / 3600 AS mean_per_second, max(records) AS peak_per_second,
       sum(size) / 3600 AS mean_bytes_per_second,
       max(bytes)::BIGINT AS peak_bytes_per_second, max(size) AS largest_record_bytes
FROM rates
GROUP BY ALL
