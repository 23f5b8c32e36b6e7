-- Cumulative sums after the cutover, which start again after each alarm.
WITH RECURSIVE points AS ${unit_points},
baseline AS (
    SELECT current_code, sum(x) / sum(n) AS p FROM points WHERE phase = 'pre'
    GROUP BY ALL HAVING p > 0 AND p < 1
), scored AS MATERIALIZED (
    SELECT current_code, snapshot_date, (rate - p) / sqrt(p * (1 - p) / n) AS z,
           row_number() OVER (PARTITION BY current_code ORDER BY snapshot_date) AS point_no
    FROM points JOIN baseline USING (current_code)
    WHERE phase = 'post'
), sums(current_code, point_no, upper_sum, lower_sum) AS (
    SELECT current_code, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM baseline
    UNION ALL
    SELECT s.current_code, s.point_no,
           greatest(0, if(greatest(upper_sum, lower_sum) > 5, 0, upper_sum) + z - 0.5),
           greatest(0, if(greatest(upper_sum, lower_sum) > 5, 0, lower_sum) - z - 0.5)
    FROM sums
    JOIN scored AS s ON s.current_code = sums.current_code AND s.point_no = sums.point_no + 1
)
SELECT current_code, snapshot_date, z, upper_sum, lower_sum,
       greatest(upper_sum, lower_sum) > 5 AS alarm
FROM scored JOIN sums USING (current_code, point_no)
