-- Open columns: p50_us, p95_us, p99_us
SELECT worker_id, count(*) AS n_sends, max(latency_us) AS max_us FROM ack_latencies GROUP BY ALL
