-- Totals rebuilt from today's units beside those reported.
WITH rebuilt AS (
    SELECT level, CASE level WHEN 'ICB' THEN mid_code WHEN 'Region' THEN top_code ELSE 'ALL' END
               AS code,
           snapshot_date, sum(denominator)::DECIMAL(28, 4) AS n, sum(numerator)::DECIMAL(28, 4) AS x
    FROM (SELECT *, unnest(['ICB', 'Region', 'National']) AS level FROM ${restate_codes})
    WHERE leaf_code IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT CASE WHEN org_type IN ('STP', 'ICB') THEN 'ICB'
                WHEN org_type = 'REGION' THEN 'Region' ELSE 'National' END AS level,
           CASE WHEN org_type = 'COUNTRY_RESPONSIBILITY' THEN 'ALL' ELSE org_code END AS code,
           snapshot_date, sum(denominator)::DECIMAL(28, 4) AS n, sum(numerator)::DECIMAL(28, 4) AS x
    FROM ${pivot_measures}
    WHERE org_type IN ('STP', 'ICB', 'REGION', 'COUNTRY_RESPONSIBILITY')
    GROUP BY ALL
)
SELECT level, code AS org_code, snapshot_date,
       rebuilt.n AS rebuilt_denominator, rebuilt.x AS rebuilt_numerator,
       reported.n AS reported_denominator, reported.x AS reported_numerator,
       (rebuilt.n - reported.n)::DECIMAL(28, 4) AS denominator_gap,
       (rebuilt.x - reported.x)::DECIMAL(28, 4) AS numerator_gap
FROM rebuilt FULL JOIN reported USING (level, code, snapshot_date)
WHERE code IS NOT NULL AND snapshot_date IS NOT NULL
