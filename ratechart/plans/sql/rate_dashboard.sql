-- The published table: every point in a phase, with that phase's lines and the overall ones.
SELECT series.*, pbar, pbar + 3 * sigma AS ucl, pbar - 3 * sigma AS lcl,
       snapshot_date, denominator, numerator, rate,
       pbar2, pbar2 + 3 * sigma2 AS ucl2, pbar2 - 3 * sigma2 AS lcl2
FROM ${series_lines}
WHERE phase IS NOT NULL
