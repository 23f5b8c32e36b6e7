-- How many times restating counts each reported code.
WITH codes AS (
    SELECT org_code, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           coalesce(sum(denominator), 0)::DECIMAL(28, 4) AS denominator
    FROM ${unit_reports}
    GROUP BY ALL
), counted AS (
    SELECT *,
           (SELECT count(*) FROM code_crosswalk
            WHERE upper(rtrim(source_code, ' ')) = upper(rtrim(org_code, ' '))) AS crosswalk_rows,
           (SELECT count(*) FROM code_crosswalk
            JOIN ${current_units} ON upper(rtrim(current_code, ' ')) = upper(rtrim(leaf_code, ' '))
            WHERE upper(rtrim(source_code, ' ')) = upper(rtrim(org_code, ' '))) AS unit_matches
    FROM codes
)
SELECT *,
       CASE WHEN crosswalk_rows = 0 THEN 'no_crosswalk'
            WHEN unit_matches = 0 THEN 'no_current_unit'
            WHEN unit_matches = 1 THEN 'mapped'
            ELSE 'multiplied' END AS status,
       (denominator * (unit_matches - 1))::DECIMAL(28, 4) AS misstated
FROM counted
