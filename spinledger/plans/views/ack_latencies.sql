-- Each send's time from its earliest sent row to its earliest acknowledgement, unless negative.
SELECT worker_id,
       epoch_us(min(event_time) FILTER (status = 'acked'))
       - epoch_us(min(event_time) FILTER (status = 'sent')) AS latency_us
FROM delivery_log
WHERE worker_id NOTNULL
GROUP BY worker_id, send_id
HAVING latency_us >= 0
