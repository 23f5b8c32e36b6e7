-- The figures that reach no organisation.
SELECT series.level, snapshot_date, sum(n)::DOUBLE AS denominator, sum(x)::DOUBLE AS numerator
FROM ${series_points}
WHERE series.org_code IS NULL
GROUP BY ALL
