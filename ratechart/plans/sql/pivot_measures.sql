-- The largest denominator and numerator of each reporter and date.
SELECT org_type, org_code, snapshot_date,
       max(measure_value) FILTER (measure = 'ESTIMATE_65_PLUS') AS denominator,
       max(measure_value) FILTER (measure = 'REGISTER_65_PLUS') AS numerator
FROM ${feed_rows}
GROUP BY ALL
