-- A whole-history chart for each of the three standard indicators.
WITH cells AS (
    SELECT org_type, org_code, snapshot_date, measure, max(measure_value) AS amount
    FROM ${unit_rows}
    GROUP BY ALL
), sums AS (
    SELECT current_code, snapshot_date, measure, sum(amount) AS amount
    FROM cells JOIN code_crosswalk ON upper(rtrim(org_code, ' ')) = upper(rtrim(source_code, ' '))
    GROUP BY ALL
), indicators(indicator, above, below, k) AS (
    VALUES ('recorded', 'REGISTER_65_PLUS', 'ESTIMATE_65_PLUS', 3),
           ('reviewed', 'REVIEWS_65_PLUS', 'REGISTER_65_PLUS', 3),
           ('referred', 'REFERRALS_65_PLUS', 'LIST_SIZE_65_PLUS', 2)
), centred AS (
    SELECT indicator, x.current_code, x.snapshot_date, n.amount::DOUBLE AS denominator,
           x.amount::DOUBLE AS numerator, x.amount / n.amount AS rate,
           sum(x.amount) OVER pool / sum(n.amount) OVER pool AS pbar, k
    FROM indicators
    JOIN sums AS x ON x.measure = above
    JOIN sums AS n
      ON n.measure = below AND n.current_code = x.current_code AND n.snapshot_date = x.snapshot_date
    WHERE x.amount IS NOT NULL AND n.amount > 0
    WINDOW pool AS (PARTITION BY indicator, x.current_code)
)
SELECT * EXCLUDE (k), pbar + k * ${sigma} AS ucl, pbar - k * ${sigma} AS lcl FROM centred
