-- The sum of the reports of each type per date.
SELECT org_type, snapshot_date,
       sum(denominator)::DOUBLE AS denominator, sum(numerator)::DOUBLE AS numerator
FROM ${pivot_measures}
GROUP BY ALL
