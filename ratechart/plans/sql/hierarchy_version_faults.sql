-- The periods that are impossible, or that do not follow on from a code's earlier ones.
WITH periods AS (
    SELECT upper(rtrim(leaf_code, ' ')) AS unit_code, effective_from, effective_to,
           CASE WHEN effective_from IS NULL THEN 'no_start'
                WHEN effective_to < effective_from THEN 'reversed' END AS impossible,
           count(DISTINCT (leaf_name, mid_code, top_code)) AS variants
    FROM org_hierarchy
    WHERE leaf_code IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, max(coalesce(effective_to, DATE 'infinity')) OVER (
                  PARTITION BY unit_code, impossible
                  ORDER BY effective_from, effective_to NULLS LAST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM periods
)
SELECT unit_code, effective_from, effective_to,
       CASE WHEN impossible IS NOT NULL THEN impossible
            WHEN effective_from <= covered_until THEN 'overlap'
            WHEN effective_from - 1 > covered_until THEN 'gap'
            WHEN variants > 1 THEN 'conflict' END AS fault,
       variants,
       CASE WHEN fault = 'gap' THEN (effective_from - covered_until - 1)::INT END AS gap_days
FROM compared
WHERE fault IS NOT NULL
