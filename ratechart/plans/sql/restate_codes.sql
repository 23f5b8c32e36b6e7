-- Each unit report once for every crosswalk row and current unit that it reaches.
SELECT r.*, current_code, u.*
FROM ${unit_reports} AS r
LEFT JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
LEFT JOIN ${current_units} AS u ON upper(rtrim(current_code, ' ')) = upper(rtrim(leaf_code, ' '))
