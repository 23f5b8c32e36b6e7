-- Binary segmentation. Each step lists the halves of the segments that the step before could cut.
WITH RECURSIVE points AS MATERIALIZED ${unit_points},
segments(current_code, after_date, end_date) AS (
    SELECT current_code, min(snapshot_date) - 1, max(snapshot_date) FROM points GROUP BY ALL
    UNION ALL
    SELECT current_code, unnest([after_date, cut]), unnest([cut, end_date])
    FROM (
        WITH sides AS (
            SELECT s.*, snapshot_date,
                   count(*) OVER earlier AS count1, count(*) OVER whole AS total,
                   sum(x) OVER earlier AS x1, sum(n) OVER earlier AS n1,
                   sum(x) OVER whole AS all_x, sum(n) OVER whole AS all_n
            FROM segments AS s
            JOIN points AS p ON p.current_code = s.current_code
                            AND snapshot_date > after_date AND snapshot_date <= end_date
            WINDOW whole AS (PARTITION BY s.current_code, after_date),
                   earlier AS (PARTITION BY s.current_code, after_date ORDER BY snapshot_date)
        ), scores AS (
            SELECT *, all_x / all_n AS p,
                   pow(x1 / n1 - (all_x - x1) / (all_n - n1), 2)
                       / (p * (1 - p) * (1 / n1 + 1 / (all_n - n1))) AS score
            FROM sides
            WHERE count1 BETWEEN 6 AND total - 6 AND all_x > 0 AND all_x < all_n
        )
        SELECT current_code, after_date, end_date, min(snapshot_date) AS cut
        FROM (SELECT *, max(score) OVER (PARTITION BY current_code, after_date) AS best FROM scores)
        WHERE best > 16 AND score >= best - 1e-9
        GROUP BY ALL
    )
), uncut AS (
    SELECT current_code, after_date, min(end_date) AS end_date FROM segments GROUP BY ALL
)
SELECT s.current_code, min(snapshot_date) AS start_date, end_date, count(*) AS point_count,
       sum(x) / sum(n) AS pbar
FROM uncut AS s
JOIN points AS p
  ON p.current_code = s.current_code AND snapshot_date > after_date AND snapshot_date <= end_date
GROUP BY ALL
