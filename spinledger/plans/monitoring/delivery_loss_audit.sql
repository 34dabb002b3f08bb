WITH sends AS (
    SELECT round_id, count(DISTINCT send_id) AS n_sends,
           count(DISTINCT send_id) FILTER (status = 'acked') AS n_acked
    FROM delivery_log
    WHERE round_id NOTNULL
    GROUP BY ALL
), logged AS (
    SELECT coalesce(round_id, key_text) AS round_id, count(*) AS n
    FROM payloads
    WHERE topic = 'slot_rounds'
    GROUP BY 1
)
SELECT sends.*, coalesce(n, 0) AS n_logged,
       CASE WHEN n_logged < n_acked THEN 'lost' WHEN n_logged > n_sends THEN 'doubled'
            ELSE 'unconfirmed' END AS finding
FROM sends LEFT JOIN logged USING (round_id)
WHERE n_logged <> n_acked
