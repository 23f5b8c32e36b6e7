-- The runs of a unit's points beyond the same limit.
WITH judged AS (
    SELECT *, point_no = count(*) OVER (PARTITION BY current_code) AS is_last,
           CASE WHEN rate > pbar + 3 * sigma + 1e-12 THEN 'high'
                WHEN rate < pbar - 3 * sigma - 1e-12 THEN 'low' END AS direction
    FROM ${centred_unit_points}
), numbered AS (
    SELECT *, point_no - rank() OVER (PARTITION BY current_code, direction ORDER BY point_no) AS run
    FROM judged
    WHERE direction IS NOT NULL
)
SELECT current_code, direction, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*) AS point_count,
       CASE direction WHEN 'high' THEN max(rate) ELSE min(rate) END AS extreme_rate,
       bool_or(is_last) AS ongoing
FROM numbered
GROUP BY current_code, direction, run
