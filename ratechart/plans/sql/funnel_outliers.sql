-- Each unit against all others of its date, allowing for overdispersion.
WITH centred AS (
    SELECT *, sum(x) OVER same_date / sum(n) OVER same_date AS pbar
    FROM ${unit_points}
    WINDOW same_date AS (PARTITION BY snapshot_date)
), scored AS (
    SELECT *, (rate - pbar) / sqrt(pbar * (1 - pbar) / n) AS z
    FROM centred
    WHERE pbar > 0 AND pbar < 1
), bounds AS (
    SELECT snapshot_date, quantile_cont(z, 0.1) AS low, quantile_cont(z, 0.9) AS high
    FROM scored
    GROUP BY ALL
), spread AS (
    SELECT snapshot_date, greatest(1, avg(pow(least(greatest(z, low), high), 2))) AS dispersion
    FROM scored JOIN bounds USING (snapshot_date)
    GROUP BY ALL
)
SELECT current_code, snapshot_date, rate, pbar, dispersion, z / sqrt(dispersion) AS adjusted_z,
       CASE WHEN adjusted_z > 3 THEN 1 WHEN adjusted_z < -3 THEN -1 ELSE 0 END AS outside
FROM scored JOIN spread USING (snapshot_date)
