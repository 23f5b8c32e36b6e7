-- The whole number by which each numerator falls short of two thirds of its denominator.
SELECT series.*, snapshot_date, denominator, numerator, rate,
       greatest(0, (((2 * n - 3 * x) * 10000)::BIGINT + 29999) // 30000) AS shortfall
FROM ${series_points}
WHERE series.org_code IS NOT NULL AND snapshot_date IS NOT NULL AND x IS NOT NULL AND n > 0
