-- The move in each unit's rate at the cutover, its trough and its recovery.
WITH points AS (SELECT * FROM ${unit_points} WHERE phase IS NOT NULL),
sides AS (
    SELECT current_code, sum(x) / sum(n) AS p,
           sum(n) FILTER (phase = 'pre') AS a, sum(x) FILTER (phase = 'pre') / a AS pre_rate,
           sum(n) FILTER (phase = 'post') AS b, sum(x) FILTER (phase = 'post') / b AS post_rate,
           min(rate) FILTER (phase = 'post') AS trough_rate
    FROM points
    GROUP BY current_code
    HAVING count(DISTINCT phase) = 2
), troughs AS (
    SELECT current_code, pre_rate, post_rate,
           CASE WHEN p > 0 AND p < 1
                THEN (post_rate - pre_rate) / sqrt(p * (1 - p) * (1 / a + 1 / b)) END AS z,
           trough_rate,
           (SELECT min(snapshot_date) FROM points
            WHERE current_code = s.current_code AND phase = 'post' AND rate <= trough_rate + 1e-12)
               AS trough_date
    FROM sides AS s
)
SELECT *, (SELECT min(snapshot_date) FROM points
           WHERE current_code = t.current_code AND snapshot_date >= trough_date
             AND rate >= pre_rate - 1e-12) AS recovery_date
FROM troughs AS t
