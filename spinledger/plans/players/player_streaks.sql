WITH totals AS (
    SELECT *, sum(net) OVER so_far AS total,
           row_number() OVER so_far - row_number() OVER (
               PARTITION BY player_id, sign(net) ORDER BY round_time, round_id) AS island
    FROM (SELECT *, net_win::DECIMAL(19, 2) - bet_amount AS net FROM ledger_rounds)
    WINDOW so_far AS (PARTITION BY player_id ORDER BY round_time, round_id)
), peaks AS (
    SELECT *, count(*) OVER (PARTITION BY player_id, sign(net), island) AS run,
           greatest(0, max(total) OVER (PARTITION BY player_id ORDER BY round_time, round_id))
               AS peak
    FROM totals
)
SELECT player_id, count(*) AS n_rounds, max(if(net > 0, run, 0)) AS longest_wins,
       max(if(net < 0, run, 0)) AS longest_losses, sum(net) AS net_total, max(peak) AS peak_net,
       max(peak - total) AS max_drawdown
FROM peaks
GROUP BY player_id
