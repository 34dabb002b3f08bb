WITH hours AS (
    SELECT array_to_string(string_split(store_key, ':')[:-2], ':') AS keyspace,
           date_trunc('hour', written_at) AS write_hour, count(*) AS n_keys,
           sum(strlen(concat(store_key, string_value, array_to_string(
               [concat(e.field_name, e.field_text) FOR e IN hash_value], ''))))::BIGINT AS n_bytes
    FROM risk_store
    GROUP BY ALL
)
SELECT *, (sum(n_keys) OVER so_far)::BIGINT AS total_keys,
       (sum(n_bytes) OVER so_far)::BIGINT AS total_bytes
FROM hours
WINDOW so_far AS (PARTITION BY keyspace ORDER BY write_hour)
