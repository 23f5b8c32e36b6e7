-- Every month between a unit's first point and its last, interpolated where there is none.
WITH points AS ${month_end_points},
months AS (
    SELECT current_code, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM points
    GROUP BY current_code
), between_points AS (
    SELECT m.*, a.n AS n0, a.x AS x0, b.n AS n1, b.x AS x1,
           coalesce((m.month_no - a.month_no) / nullif(b.month_no - a.month_no, 0), 0) AS along
    FROM months AS m
    ASOF JOIN points AS a ON m.current_code = a.current_code AND m.month_no >= a.month_no
    ASOF JOIN points AS b ON m.current_code = b.current_code AND m.month_no <= b.month_no
)
SELECT current_code,
       last_day(make_date((month_no - 1) // 12, (month_no - 1) % 12 + 1, 1)) AS snapshot_date,
       n0 + along * (n1 - n0) AS denominator, x0 + along * (x1 - x0) AS numerator,
       numerator / denominator AS rate, along > 0 AS imputed
FROM between_points
