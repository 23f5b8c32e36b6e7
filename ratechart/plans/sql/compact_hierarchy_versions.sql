-- The unbroken stretches that equal versions cover.
WITH usable AS (
    SELECT {leaf_code: leaf_code, leaf_name: leaf_name, mid_code: mid_code, mid_name: mid_name,
            top_code: top_code, top_name: top_name, org_kind: org_kind} AS says,
           effective_from, effective_to
    FROM org_hierarchy
    WHERE leaf_code IS NOT NULL AND effective_from <= coalesce(effective_to, DATE 'infinity')
), starts AS (
    SELECT DISTINCT says, effective_from
    FROM usable AS u
    WHERE NOT EXISTS (
        SELECT 1 FROM usable AS earlier
        WHERE earlier.says IS NOT DISTINCT FROM u.says AND earlier.effective_from < u.effective_from
          AND (earlier.effective_to IS NULL OR earlier.effective_to + 1 >= u.effective_from))
), placed AS (
    SELECT says, effective_to,
           (SELECT max(s.effective_from) FROM starts AS s
            WHERE s.says IS NOT DISTINCT FROM u.says AND s.effective_from <= u.effective_from)
               AS stretch_from
    FROM usable AS u
)
SELECT says.*, stretch_from AS effective_from,
       CASE WHEN count(effective_to) = count(*) THEN max(effective_to) END AS effective_to,
       count(*) AS merged_rows
FROM placed
GROUP BY says, stretch_from
