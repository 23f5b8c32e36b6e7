-- Each unit's part in the published out-of-limit points of its board.
WITH units AS (
    SELECT mid_code, mid_name, top_name, leaf_code, snapshot_date, ${phase} AS phase,
           sum(denominator) AS n, sum(numerator) AS x
    FROM ${restate_codes}
    GROUP BY ALL
), centred AS (
    SELECT *, sum(x) OVER unit / nullif(sum(n) OVER unit, 0) AS own_pbar
    FROM units
    WINDOW unit AS (PARTITION BY mid_code, mid_name, top_name, leaf_code, phase)
)
SELECT mid_code, u.mid_name, u.top_name, u.snapshot_date,
       if(outside = 1, 'high', 'low') AS direction, b.rate - pbar AS departure, leaf_code,
       x / nullif(n, 0) AS rate,
       (coalesce(x, 0) - coalesce(n, 0) * coalesce(own_pbar, pbar)) / denominator AS own_effect,
       coalesce(n * (own_pbar - pbar), 0) / denominator AS standing_effect
FROM ${judgeable_points} AS b
JOIN centred AS u ON org_code = mid_code AND b.snapshot_date = u.snapshot_date
 AND b.mid_name IS NOT DISTINCT FROM u.mid_name AND b.top_name IS NOT DISTINCT FROM u.top_name
WHERE level = 'ICB' AND outside <> 0
