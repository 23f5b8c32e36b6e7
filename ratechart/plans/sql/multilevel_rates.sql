-- The figures and rate of every series and date.
SELECT snapshot_date, denominator, numerator, rate,
       series.level, series.org_code, series.org_name, series.mid_name, series.top_name
FROM ${series_points}
