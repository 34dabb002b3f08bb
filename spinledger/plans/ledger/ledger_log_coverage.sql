SELECT date_trunc('hour', log_time) AS log_hour, count(*) AS n_rounds,
       count(*) FILTER (differing = '') AS n_stored, count(*) FILTER (differing <> '') AS n_altered,
       count(*) - count(differing) AS n_missing
FROM valid_rounds LEFT JOIN key_repeats USING (partition_id, log_offset)
WHERE copy_no = 1
GROUP BY ALL
