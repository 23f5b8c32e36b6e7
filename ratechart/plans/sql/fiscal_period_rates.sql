-- Pooled rates and closing figures per financial quarter and year.
WITH filed AS (
    SELECT *, (year(snapshot_date) - if(month(snapshot_date) < 4, 1, 0))::INT AS fiscal_year,
           unnest(['FY', 'Q' || ((month(snapshot_date) + 8) % 12 // 3 + 1)]) AS fiscal_period
    FROM ${series_points}
    WHERE series.org_code IS NOT NULL AND snapshot_date IS NOT NULL AND x IS NOT NULL AND n > 0
)
SELECT series.*, fiscal_year, fiscal_period, count(*) AS point_count,
       sum(x) / sum(n) AS pooled_rate, max(snapshot_date) AS closing_date,
       arg_max(denominator, snapshot_date) AS closing_denominator,
       arg_max(numerator, snapshot_date) AS closing_numerator,
       arg_max(rate, snapshot_date) AS closing_rate
FROM filed
GROUP BY series, fiscal_year, fiscal_period
