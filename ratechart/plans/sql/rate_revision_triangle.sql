-- The units' overall figures as known at each horizon. A null horizon stands for no limit.
WITH copies AS (
    SELECT *, unnest([15, 30, 60, 90, 180, 365, NULL]) AS horizon_days
    FROM ${timed_feed_rows}
    WHERE org_type IN ('CCG', 'SUB_ICB_LOC') AND measure IN ('ESTIMATE_65_PLUS', 'REGISTER_65_PLUS')
      AND COLUMNS(*) IS NOT NULL
), reports AS (
    SELECT snapshot_date, horizon_days, org_type, org_code,
           max(measure_value) FILTER (measure = 'ESTIMATE_65_PLUS') AS n,
           max(measure_value) FILTER (measure = 'REGISTER_65_PLUS') AS x
    FROM copies
    WHERE horizon_days IS NULL OR loaded_at::DATE <= snapshot_date + horizon_days
    GROUP BY ALL
), totals AS (
    SELECT snapshot_date, horizon_days, count(*) AS reporter_count,
           sum(n)::DECIMAL(28, 4) AS denominator, sum(x)::DECIMAL(28, 4) AS numerator
    FROM reports
    GROUP BY ALL
)
SELECT t.*, t.numerator / nullif(t.denominator, 0) AS rate,
       t.numerator / nullif(settled.numerator, 0) AS completeness
FROM totals AS t JOIN totals AS settled USING (snapshot_date)
WHERE t.horizon_days IS NOT NULL AND settled.horizon_days IS NULL
