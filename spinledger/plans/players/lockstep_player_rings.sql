WITH RECURSIVE visits AS (
    SELECT DISTINCT agent_id, game_code, date_trunc('second', round_time) AS played, player_id
    FROM ledger_rounds
), links AS (
    SELECT a.player_id, b.player_id AS other
    FROM visits a JOIN visits b USING (agent_id, game_code, played)
    WHERE a.player_id <> b.player_id
    GROUP BY ALL
    HAVING count(*) >= 5
), reachable AS (
    SELECT player_id, player_id AS other FROM links
    UNION
    SELECT reachable.player_id, links.other
    FROM reachable JOIN links ON links.player_id = reachable.other
)
SELECT player_id, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.player_id = reachable.player_id) AS n_links
FROM reachable
GROUP BY player_id
