-- Limits from the twelve calendar months before each point's own.
WITH points AS ${unit_points},
centred AS (
    SELECT p.current_code, p.snapshot_date, p.rate, p.n AS denominator,
           count(b.n) AS baseline_points,
           CASE WHEN count(b.n) >= 6 THEN sum(b.x) / sum(b.n) END AS pbar
    FROM points AS p
    LEFT JOIN points AS b
      ON b.current_code = p.current_code AND b.month_no BETWEEN p.month_no - 12 AND p.month_no - 1
    GROUP BY ALL
)
SELECT * EXCLUDE (denominator), pbar + 3 * ${sigma} AS ucl, pbar - 3 * ${sigma} AS lcl FROM centred
