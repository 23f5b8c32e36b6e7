-- Rates pulled towards their date's pooled rate.
WITH points AS (SELECT * FROM ${unit_points} WHERE x BETWEEN 0 AND n),
priors AS (
    SELECT snapshot_date, count(*) AS k, sum(x) / sum(n) AS p FROM points
    GROUP BY ALL HAVING k >= 2 AND p > 0 AND p < 1
), spread AS (
    SELECT snapshot_date, p,
           greatest(0, (sum(n * pow(rate - p, 2)) - (k - 1) * p * (1 - p))
                       / (sum(n) - sum(pow(n, 2)) / sum(n))) AS between_variance
    FROM points JOIN priors USING (snapshot_date)
    GROUP BY snapshot_date, k, p
)
SELECT current_code, snapshot_date, rate, p AS prior_rate, between_variance,
       between_variance / (between_variance + p * (1 - p) / n) AS weight,
       weight * rate + (1 - weight) * p AS shrunken_rate
FROM points JOIN spread USING (snapshot_date)
