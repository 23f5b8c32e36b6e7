-- Every release built in full, and each of today's points beside the first that gave it a rate.
WITH loads AS (
    FROM ${timed_feed_rows} WHERE org_type IN ('CCG', 'SUB_ICB_LOC', 'COUNTRY_RESPONSIBILITY')
), releases AS (
    SELECT last_day(loaded_at) + 1 AS release FROM loads WHERE loaded_at IS NOT NULL
    UNION
    SELECT DATE 'infinity'
), reports AS (
    SELECT release, org_type, org_code, snapshot_date,
           max(measure_value) FILTER (measure = 'ESTIMATE_65_PLUS') AS n,
           max(measure_value) FILTER (measure = 'REGISTER_65_PLUS') AS x
    FROM loads JOIN releases ON coalesce(loaded_at::DATE, DATE '99999-01-01') < release
    GROUP BY ALL
), counted AS (
    SELECT release, unnest(${unit_series}) AS series, snapshot_date, n, x
    FROM reports
    JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
    JOIN ${current_units} ON upper(rtrim(current_code, ' ')) = upper(rtrim(leaf_code, ' '))
    WHERE org_type <> 'COUNTRY_RESPONSIBILITY'
    UNION ALL
    SELECT release,
           {level: 'National', org_name: 'ALL', org_code: 'ALL', mid_name: NULL, top_name: NULL},
           snapshot_date, n, x
    FROM reports
    WHERE org_type = 'COUNTRY_RESPONSIBILITY'
), points AS (
    SELECT release, series, snapshot_date, ${phase} AS phase,
           sum(n) AS denominator, sum(x) AS numerator
    FROM counted
    WHERE series.org_code IS NOT NULL AND phase IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, numerator / nullif(denominator, 0) AS rate,
           sum(numerator) OVER side / nullif(sum(denominator) OVER side, 0) AS pbar
    FROM points
    WINDOW side AS (PARTITION BY release, series, phase)
), judged AS (
    SELECT *, 3 * ${sigma} + 1e-12 AS width,
           (rate - pbar > width)::INT - (pbar - rate > width)::INT AS signal
    FROM centred
), firsts AS (
    FROM judged WHERE rate IS NOT NULL AND isfinite(release)
    QUALIFY release = min(release) OVER (PARTITION BY series, snapshot_date)
)
SELECT unnest(t.series), t.snapshot_date, f.release AS first_release, f.rate AS first_rate,
       f.pbar AS first_pbar, f.signal AS first_signal, t.rate, t.pbar, t.signal
FROM judged AS t LEFT JOIN firsts AS f USING (series, snapshot_date)
WHERE NOT isfinite(t.release)
