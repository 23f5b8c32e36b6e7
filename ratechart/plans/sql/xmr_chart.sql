-- Individuals charts per unit and phase, with large moving ranges screened out.
WITH ranged AS (
    SELECT current_code, snapshot_date, phase, rate,
           abs(rate - lag(rate) OVER (pool ORDER BY snapshot_date)) AS moving_range,
           avg(rate) OVER pool AS mean_rate
    FROM ${unit_points}
    WHERE phase IS NOT NULL
    WINDOW pool AS (PARTITION BY current_code, phase)
), screened AS (
    SELECT current_code, phase, avg(moving_range) AS mean_range
    FROM (SELECT * FROM ranged
          QUALIFY moving_range <= 3.267 * avg(moving_range) OVER (PARTITION BY current_code, phase))
    GROUP BY ALL
)
SELECT *, mean_rate + 2.66 * mean_range AS ucl, mean_rate - 2.66 * mean_range AS lcl
FROM ranged LEFT JOIN screened USING (current_code, phase)
