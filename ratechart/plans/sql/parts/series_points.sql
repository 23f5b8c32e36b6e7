-- The points of all dashboard series, with the series key as one value and exact figures n and x.
WITH counted AS (
    SELECT unnest(${unit_series}) AS series, snapshot_date, denominator, numerator
    FROM ${restate_codes}
    UNION ALL
    SELECT {level: level, org_name: org_name, org_code: org_code, mid_name: NULL, top_name: NULL},
           snapshot_date, denominator, numerator
    FROM ${national_reports}
), summed AS (
    SELECT series, snapshot_date, sum(denominator) AS n, sum(numerator) AS x
    FROM counted
    GROUP BY ALL
)
SELECT *, n::DOUBLE AS denominator, x::DOUBLE AS numerator, x / nullif(n, 0) AS rate,
       ${phase} AS phase
FROM summed
