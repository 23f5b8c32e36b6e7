-- Every point with both of its centre lines and their standard errors.
WITH centred AS (
    SELECT *,
           sum(x) OVER whole / nullif(sum(n) OVER whole, 0) AS pbar2,
           sum(x) OVER side / nullif(sum(n) OVER side, 0) AS pbar
    FROM ${series_points}
    WHERE series.org_code IS NOT NULL
    WINDOW whole AS (PARTITION BY series), side AS (PARTITION BY series, phase)
)
SELECT *, ${sigma} AS sigma, ${overall_sigma} AS sigma2 FROM centred
