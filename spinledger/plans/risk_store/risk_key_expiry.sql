SELECT store_key, string_value, len(hash_value)::INT AS n_hash_fields, written_at
FROM risk_store
WHERE NOT starts_with(store_key, 'risk:round:')
      OR written_at + INTERVAL 24 HOUR > (SELECT max(written_at) FROM risk_store)
