-- The centre line of the points that remain when outliers are removed again and again.
WITH RECURSIVE remaining(current_code, phase, removals, n, x) AS (
    SELECT current_code, phase, 0, n, x FROM ${unit_points} WHERE phase IS NOT NULL
    UNION ALL
    SELECT current_code, phase, removals + 1, n, x
    FROM (
        SELECT *, abs(x / n - p) <= 3 * sqrt(p * (1 - p) / n) AS stays
        FROM (SELECT *, sum(x) OVER (PARTITION BY current_code, phase)
                        / sum(n) OVER (PARTITION BY current_code, phase) AS p FROM remaining)
        WHERE p > 0 AND p < 1
    )
    QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY current_code, phase)
)
SELECT current_code, phase, max(count(*)) OVER pool AS point_count, count(*) AS kept_points,
       removals AS rounds, sum(x) / sum(n) AS pbar
FROM remaining
GROUP BY current_code, phase, removals
WINDOW pool AS (PARTITION BY current_code, phase)
QUALIFY removals = max(removals) OVER pool
