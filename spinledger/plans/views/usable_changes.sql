-- The changes that set a key's total, or delete the key if the total is null.
SELECT DISTINCT change_seq, player_game_key, changed_at, total
FROM (
    SELECT *, CASE WHEN json_type(number) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN try_cast(number ->> '$' AS DOUBLE) END AS total
    FROM (
        SELECT *, if(json_type(doc) = 'OBJECT', doc -> '$.NET_WIN', doc) AS number
        FROM (SELECT *, try_cast(total_json AS JSON) AS doc FROM netwin_changes)
    )
)
WHERE player_game_key NOTNULL AND (total_json ISNULL OR isfinite(total))
