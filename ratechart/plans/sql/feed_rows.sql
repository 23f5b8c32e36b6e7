-- Every row of both feeds, with the feed that it came from.
SELECT org_type, org_code, measure, measure_value, snapshot_date, 'legacy' AS feed FROM feed_legacy
UNION ALL
SELECT org_type, org_code, measure, measure_value, snapshot_date, 'current' FROM feed_current
