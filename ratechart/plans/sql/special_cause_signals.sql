-- The control-chart rules, each tested on the list of the points that it looks back over.
WITH recent AS (
    SELECT *,
           list(rate - pbar) OVER (phase ROWS 6 PRECEDING) AS offsets,
           list(rate) OVER (phase ROWS 6 PRECEDING) AS rates,
           list(rate - (pbar + 2 * (ucl - pbar) / 3) > 1e-12) OVER (phase ROWS 2 PRECEDING) AS high,
           list((pbar - 2 * (ucl - pbar) / 3) - rate > 1e-12) OVER (phase ROWS 2 PRECEDING) AS low
    FROM ${judgeable_points}
    WINDOW phase AS (PARTITION BY level, org_name, org_code, mid_name, top_name, ${phase}
                     ORDER BY snapshot_date)
), stepped AS (
    SELECT *, [rates[i + 1] - rates[i] FOR i IN range(1, len(rates))] AS steps FROM recent
)
SELECT level, org_name, org_code, mid_name, top_name, snapshot_date, rate, outside,
       CASE WHEN len(offsets) < 7 THEN 0 WHEN list_min(offsets) > 1e-12 THEN 1
            WHEN list_max(offsets) < -1e-12 THEN -1 ELSE 0 END AS shift,
       CASE WHEN len(steps) < 6 THEN 0 WHEN list_min(steps) > 1e-12 THEN 1
            WHEN list_max(steps) < -1e-12 THEN -1 ELSE 0 END AS trend,
       CASE WHEN high[-1] AND (high[-2] OR high[-3]) THEN 1
            WHEN low[-1] AND (low[-2] OR low[-3]) THEN -1 ELSE 0 END AS two_of_three
FROM stepped
