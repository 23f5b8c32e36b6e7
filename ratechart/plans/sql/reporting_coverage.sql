-- Expected, reporting and timely units per region and month end.
WITH due AS (
    SELECT DISTINCT snapshot_date FROM ${feed_rows} WHERE snapshot_date = last_day(snapshot_date)
), expected AS (
    SELECT DISTINCT top_code, upper(rtrim(leaf_code, ' ')) AS unit_code, snapshot_date
    FROM org_hierarchy
    JOIN due ON snapshot_date BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
    WHERE org_kind = 'CLINICAL COMMISSIONING GROUP' AND leaf_code IS NOT NULL
), received AS (
    SELECT upper(rtrim(org_code, ' ')) AS unit_code, snapshot_date,
           min(loaded_at)::DATE - snapshot_date AS days
    FROM ${timed_feed_rows}
    WHERE org_type IN ('CCG', 'SUB_ICB_LOC') AND measure = 'REGISTER_65_PLUS'
      AND measure_value IS NOT NULL
    GROUP BY unit_code, snapshot_date
)
SELECT top_code, snapshot_date, count(*) AS expected_units,
       count(received.unit_code) AS reported_units, count(*) FILTER (days <= 30) AS timely_units,
       median(days)::DOUBLE AS median_lag_days
FROM expected LEFT JOIN received USING (unit_code, snapshot_date)
GROUP BY ALL
