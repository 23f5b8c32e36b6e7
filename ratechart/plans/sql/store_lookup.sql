-- Each link of the crosswalk, with its number of copies and the units that it leads to.
SELECT upper(rtrim(source_code, ' ')) AS source_key, current_code, count(*) AS copies, u.*
FROM code_crosswalk
LEFT JOIN ${current_units} AS u ON upper(rtrim(current_code, ' ')) = upper(rtrim(leaf_code, ' '))
WHERE source_code IS NOT NULL
GROUP BY ALL
