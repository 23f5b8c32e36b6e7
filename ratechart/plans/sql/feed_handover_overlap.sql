-- The units and dates that both feeds cover.
SELECT unit_code, snapshot_date,
       max(n) FILTER (feed = 'legacy') AS legacy_denominator,
       max(x) FILTER (feed = 'legacy') AS legacy_numerator,
       max(n) FILTER (feed = 'current') AS current_denominator,
       max(x) FILTER (feed = 'current') AS current_numerator,
       legacy_denominator IS NOT DISTINCT FROM current_denominator
           AND legacy_numerator IS NOT DISTINCT FROM current_numerator AS agrees,
       count(DISTINCT (org_type, org_code, measure)) > count(DISTINCT measure) AS counted_twice
FROM ${unit_figure_rows}
GROUP BY unit_code, snapshot_date
HAVING count(DISTINCT feed) = 2
