-- Each region's yearly change in rate, as a rate effect and a mix effect.
WITH units AS (
    SELECT top_code, leaf_code, snapshot_date, sum(denominator) AS n, sum(numerator) AS x
    FROM ${restate_codes}
    WHERE leaf_code IS NOT NULL AND top_code IS NOT NULL AND snapshot_date = last_day(snapshot_date)
    GROUP BY ALL
    HAVING n > 0 AND x IS NOT NULL
), paired AS (
    SELECT b.top_code, b.snapshot_date, a.x / a.n AS r0, b.x / b.n AS r1,
           a.n / sum(a.n) OVER same_region AS w0, b.n / sum(b.n) OVER same_region AS w1
    FROM units AS a
    JOIN units AS b ON a.top_code = b.top_code AND a.leaf_code = b.leaf_code
                   AND b.snapshot_date = last_day(a.snapshot_date + INTERVAL 1 YEAR)
    WINDOW same_region AS (PARTITION BY b.top_code, b.snapshot_date)
)
SELECT top_code, snapshot_date, count(*) AS unit_count,
       sum(w0 * r0) AS earlier_rate, sum(w1 * r1) AS rate,
       sum((r1 - r0) * (w0 + w1) / 2) AS rate_effect, sum((w1 - w0) * (r0 + r1) / 2) AS mix_effect
FROM paired
GROUP BY ALL
