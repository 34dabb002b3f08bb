WITH texts AS (
    SELECT *, [[e.field_text FOR e IN hash_value IF e.field_name = name][1]
               FOR name IN ['player_id', 'game_code', 'bet_amount', 'net_win']] AS text,
           '-?(0|[1-9][0-9]*)' AS whole, whole || '([.][0-9]+)?([eE][-+]?[0-9]+)?' AS number
    FROM risk_store
    WHERE hash_value NOTNULL
), entries AS (
    SELECT substr(store_key, 12) AS round_id, *
    FROM (
        SELECT store_key, written_at, player_id, game_code, bet_amount, net_win
        FROM stored_strings
        WHERE hash_value ISNULL
        UNION ALL
        SELECT store_key, written_at,
               if(text[1] SIMILAR TO whole, try_cast(text[1] AS BIGINT), NULL), text[2],
               if(text[3] SIMILAR TO number, try_cast(text[3] AS DOUBLE), NULL),
               if(text[4] SIMILAR TO number, try_cast(text[4] AS DOUBLE), NULL)
        FROM texts
    )
    WHERE starts_with(store_key, 'risk:round:')
), compared AS (
    SELECT round_id,
           concat_ws(',',
               if(e.player_id <> l.player_id, 'player_id', NULL),
               if(e.game_code <> l.game_code, 'game_code', NULL),
               if(try_cast(e.bet_amount::VARCHAR AS DECIMAL(18, 2)) = l.bet_amount,
                   NULL, 'bet_amount'),
               if(try_cast(e.net_win::VARCHAR AS DECIMAL(18, 2)) = l.net_win, NULL, 'net_win'))
                   AS names,
           CASE
               WHEN l.round_time ISNULL THEN 'missing_in_ledger'
               WHEN e.store_key ISNULL THEN
                   if(l.round_time >= min(e.written_at) OVER (), 'missing_in_store', NULL)
               WHEN e.player_id ISNULL OR e.game_code ISNULL OR e.bet_amount ISNULL
                    OR e.net_win ISNULL THEN 'unreadable'
               WHEN names <> '' THEN 'differs'
           END AS finding
    FROM ledger_rounds l FULL JOIN entries e USING (round_id)
)
SELECT round_id, finding, if(finding = 'differs', names, NULL) AS differing
FROM compared
WHERE finding NOTNULL
