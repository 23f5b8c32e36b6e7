-- Trend and yearly pattern by classical additive decomposition.
WITH points AS ${month_end_points},
trends AS (
    SELECT p.current_code, p.snapshot_date, p.rate, month(p.snapshot_date) AS calendar_month,
           CASE WHEN count(*) = 13
                THEN sum(b.rate / if(abs(b.month_no - p.month_no) = 6, 24, 12)) END AS trend
    FROM points AS p
    JOIN points AS b ON b.current_code = p.current_code AND abs(b.month_no - p.month_no) <= 6
    GROUP BY ALL
), pattern AS (
    SELECT current_code, calendar_month,
           avg(rate - trend) - avg(avg(rate - trend)) OVER (PARTITION BY current_code) AS seasonal
    FROM trends
    WHERE trend IS NOT NULL
    GROUP BY current_code, calendar_month
    QUALIFY count(*) OVER (PARTITION BY current_code) = 12
)
SELECT current_code, snapshot_date, rate, trend, seasonal, rate - seasonal AS adjusted_rate
FROM trends LEFT JOIN pattern USING (current_code, calendar_month)
