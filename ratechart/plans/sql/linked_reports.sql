-- Each unit report with the current codes that it is linked to.
SELECT r.*, current_code, count(*) AS copies
FROM ${unit_reports} AS r
LEFT JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
GROUP BY ALL
