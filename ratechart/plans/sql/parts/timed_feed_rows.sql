-- Every row of both feeds, with the time at which it arrived.
SELECT org_type, org_code, measure, measure_value, snapshot_date, loaded_at FROM feed_legacy
UNION ALL
SELECT org_type, org_code, measure, measure_value, snapshot_date, loaded_at FROM feed_current
