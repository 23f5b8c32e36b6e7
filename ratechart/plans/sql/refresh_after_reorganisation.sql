-- The dashboard under the later lookups, with a flag on the series to which some code has moved.
WITH earlier AS ${times_mapped},
later AS (
    WITH code_crosswalk AS (FROM code_crosswalk_next), org_hierarchy AS (FROM org_hierarchy_next)
    FROM ${times_mapped}
), chart AS (
    WITH code_crosswalk AS (FROM code_crosswalk_next), org_hierarchy AS (FROM org_hierarchy_next)
    FROM ${rate_dashboard}
), moved AS (
    SELECT DISTINCT series.*, true AS affected
    FROM ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier))
)
SELECT c.*, coalesce(m.affected, false) AS affected
FROM chart AS c
LEFT JOIN moved AS m ON c.level = m.level AND c.org_code = m.org_code
 AND c.org_name IS NOT DISTINCT FROM m.org_name
 AND c.mid_name IS NOT DISTINCT FROM m.mid_name
 AND c.top_name IS NOT DISTINCT FROM m.top_name
