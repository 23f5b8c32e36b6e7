-- The usable points of each current code, with exact figures n and x.
SELECT current_code, snapshot_date, sum(denominator) AS n, sum(numerator) AS x, x / n AS rate,
       ${phase} AS phase, year(snapshot_date) * 12 + month(snapshot_date) AS month_no
FROM ${unit_reports}
JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
WHERE current_code IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY current_code, snapshot_date
HAVING n > 0 AND x IS NOT NULL
