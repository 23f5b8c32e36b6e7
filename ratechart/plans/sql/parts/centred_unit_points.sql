-- The points of the units whose pooled rate lies strictly between 0 and 1, numbered by date.
SELECT *, sqrt(pbar * (1 - pbar) / n) AS sigma
FROM (
    SELECT *, sum(x) OVER unit / sum(n) OVER unit AS pbar,
           row_number() OVER (unit ORDER BY snapshot_date) AS point_no
    FROM ${unit_points}
    WINDOW unit AS (PARTITION BY current_code)
)
WHERE pbar > 0 AND pbar < 1
