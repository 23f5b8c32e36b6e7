-- Each spelling of a unit code beside the crosswalk spellings that it matches.
SELECT DISTINCT org_code, source_code, current_code, org_code = source_code AS spelled_alike
FROM ${unit_rows}
LEFT JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
