-- The cells that were sent with several values.
SELECT org_type, org_code, measure, snapshot_date, count(*) AS row_count,
       count(DISTINCT measure_value) AS value_count,
       min(measure_value) AS smallest_value, max(measure_value) AS largest_value,
       first(measure_value ORDER BY loaded_at DESC NULLS LAST, measure_value DESC) AS latest_value,
       largest_value > latest_value AS overstated
FROM ${timed_feed_rows}
WHERE measure_value IS NOT NULL
GROUP BY org_type, org_code, measure, snapshot_date
HAVING value_count > 1
