-- The whole-history centre line and limits of every point.
SELECT series.*, pbar2, pbar2 + 3 * sigma2 AS ucl2, pbar2 - 3 * sigma2 AS lcl2,
       snapshot_date, denominator, numerator, rate
FROM ${series_lines}
