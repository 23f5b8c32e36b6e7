-- Board rates under the version of each unit that was in force on the date.
WITH placed AS (
    SELECT r.*, mid_code, top_code
    FROM ${unit_reports} AS r
    LEFT JOIN org_hierarchy
      ON upper(rtrim(org_code, ' ')) = upper(rtrim(leaf_code, ' '))
     AND org_kind = 'CLINICAL COMMISSIONING GROUP'
     AND snapshot_date BETWEEN effective_from AND coalesce(effective_to, DATE 'infinity')
    WHERE snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY org_type, org_code, snapshot_date
        ORDER BY effective_from DESC, mid_code NULLS LAST, top_code NULLS LAST) = 1
)
SELECT mid_code, top_code, snapshot_date, count(*) AS report_count,
       sum(p.denominator)::DOUBLE AS denominator, sum(p.numerator)::DOUBLE AS numerator,
       sum(p.numerator) / nullif(sum(p.denominator), 0) AS rate
FROM placed AS p
GROUP BY ALL
