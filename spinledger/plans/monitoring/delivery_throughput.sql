WITH events AS (
    SELECT status, date_trunc('second', min(event_time)) AS second_start
    FROM delivery_log
    WHERE event_time NOTNULL AND status IN ('sent', 'acked', 'failed')
    GROUP BY send_id, status
)
SELECT DISTINCT second_start,
       count(*) FILTER (status = 'acked') OVER (PARTITION BY second_start) AS acks_per_second,
       count(*) FILTER (status = 'sent') OVER so_far AS sent_total,
       count(*) FILTER (status = 'acked') OVER so_far AS acked_total,
       count(*) FILTER (status = 'failed') OVER so_far AS failed_total
FROM events
WINDOW so_far AS (ORDER BY second_start)
