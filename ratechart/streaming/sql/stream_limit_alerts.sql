-- The points of the new collection that lie outside limits made from the old one.
WITH reports AS (
    SELECT feed, org_type, org_code, unit_code, snapshot_date, max(n) AS n, max(x) AS x
    FROM ${unit_figure_rows}
    GROUP BY ALL
), points AS (
    SELECT feed, current_code, snapshot_date, sum(r.n) AS n, sum(r.x) AS x
    FROM reports AS r JOIN code_crosswalk ON unit_code = upper(rtrim(source_code, ' '))
    GROUP BY ALL
    HAVING sum(r.n) > 0 AND sum(r.x) IS NOT NULL
), frozen AS (
    SELECT current_code, sum(x) / sum(n) AS pbar
    FROM points
    WHERE feed = 'legacy' AND ${phase} = 'post'
    GROUP BY ALL
    HAVING pbar > 0 AND pbar < 1
)
SELECT current_code, snapshot_date, x / n AS rate, pbar,
       pbar + 3 * sqrt(pbar * (1 - pbar) / n) AS ucl,
       pbar - 3 * sqrt(pbar * (1 - pbar) / n) AS lcl,
       CASE WHEN rate > ucl + 1e-12 THEN 'high' WHEN rate < lcl - 1e-12 THEN 'low' END AS direction
FROM points JOIN frozen USING (current_code)
WHERE feed = 'current' AND direction IS NOT NULL
