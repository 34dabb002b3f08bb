-- Open columns: score
WITH verdicts AS (
    FROM player_reviews
    WHERE is_abuse NOTNULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT player_id, is_abuse AS label,
       CASE WHEN is_abuse ISNULL THEN 'unlabelled'
            WHEN reviewed_at + INTERVAL 7 DAY > (SELECT max(reviewed_at) FROM player_reviews)
                THEN 'test'
            ELSE 'train' END AS fold
FROM (SELECT DISTINCT player_id FROM ledger_rounds) LEFT JOIN verdicts USING (player_id)
