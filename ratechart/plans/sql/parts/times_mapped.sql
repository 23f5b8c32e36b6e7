-- How often each reported unit code counts towards each series.
SELECT org_code AS reported_code, series, count(*) AS times
FROM (
    SELECT org_code, unnest(${unit_series}) AS series
    FROM (SELECT DISTINCT org_code FROM ${unit_reports})
    JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
    JOIN ${current_units} ON upper(rtrim(current_code, ' ')) = upper(rtrim(leaf_code, ' '))
)
GROUP BY ALL
