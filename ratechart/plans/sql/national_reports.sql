-- The national reports under the labels of their series.
SELECT 'National' AS level, 'ALL' AS org_name, 'ALL' AS org_code, r.org_code AS reported_code,
       snapshot_date, denominator, numerator
FROM ${pivot_measures} AS r
WHERE org_type = 'COUNTRY_RESPONSIBILITY'
