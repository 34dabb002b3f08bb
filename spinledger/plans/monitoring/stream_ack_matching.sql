WITH sends AS (
    SELECT send_id, min(event_time) AS sent_at
    FROM delivery_log
    WHERE status = 'sent' AND event_time NOTNULL
    GROUP BY ALL
)
SELECT sends.*, coalesce(first(status ORDER BY event_time, status), 'unanswered') AS outcome,
       min(epoch_us(event_time) - epoch_us(sent_at)) AS latency_us
FROM sends
LEFT JOIN delivery_log answers
    ON answers.send_id = sends.send_id AND status IN ('acked', 'failed')
       AND event_time BETWEEN sent_at AND sent_at + INTERVAL 60 SECOND
GROUP BY ALL
