-- The rates of the groups of codes that reorganisations connect.
WITH RECURSIVE links AS (
    SELECT unnest([giver, taker]) AS one, unnest([taker, giver]) AS other
    FROM ${succession_links}
    WHERE giver <> taker
), connected(code, relative) AS (
    SELECT one, one FROM links
    UNION
    SELECT code, other FROM connected JOIN links ON relative = one
), areas AS (
    SELECT code, min(relative) AS smallest, count(*) AS codes FROM connected GROUP BY ALL
)
SELECT coalesce(smallest, upper(rtrim(org_code, ' '))) AS area_code, snapshot_date,
       coalesce(codes, 1) AS code_count,
       sum(r.denominator)::DOUBLE AS denominator, sum(r.numerator)::DOUBLE AS numerator,
       sum(r.numerator) / nullif(sum(r.denominator), 0) AS rate
FROM ${unit_reports} AS r
LEFT JOIN areas ON code = upper(rtrim(org_code, ' '))
WHERE org_code IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL
