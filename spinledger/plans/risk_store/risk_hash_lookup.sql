SELECT store_key, outcome, element.field_name, element.field_text
FROM (
    SELECT store_key,
           CASE WHEN len(hash_value) > 0 THEN 'found'
                WHEN written_at NOTNULL AND hash_value ISNULL THEN 'wrong_type'
                ELSE 'missing' END AS outcome,
           unnest(if(len(hash_value) > 0, hash_value, [NULL])) AS element
    FROM (SELECT 'risk:round:' || round_id AS store_key FROM ledger_rounds WHERE net_win >= 100)
    LEFT JOIN risk_store USING (store_key)
)
