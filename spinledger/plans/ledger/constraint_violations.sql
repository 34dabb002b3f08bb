WITH cells AS (
    FROM (SELECT row_seq, COLUMNS(* EXCLUDE (row_seq, saved_at))::VARCHAR FROM settled_rounds)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (* EXCLUDE (row_seq)))
)
SELECT row_seq, field_name, if(text ISNULL, 'not_null', 'max_length') AS rule_name,
       length(text)::INT AS text_length
FROM cells
WHERE text ISNULL
    OR length(text) > MAP {'round_id': 64, 'game_code': 32, 'currency': 10}[field_name]
