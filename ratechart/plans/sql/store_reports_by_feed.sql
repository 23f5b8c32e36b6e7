-- The reports behind the dashboard, pivoted within each feed.
SELECT org_type, org_code, snapshot_date,
       max(measure_value) FILTER (measure = 'ESTIMATE_65_PLUS') AS denominator,
       max(measure_value) FILTER (measure = 'REGISTER_65_PLUS') AS numerator
FROM ${feed_rows}
WHERE org_type IN ('CCG', 'SUB_ICB_LOC', 'COUNTRY_RESPONSIBILITY')
GROUP BY feed, org_type, org_code, snapshot_date
