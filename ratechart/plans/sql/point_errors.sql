-- The standard error of each point around its whole-history centre line.
SELECT series.*, snapshot_date, denominator, pbar2 AS pbar, sigma2 AS sigma FROM ${series_lines}
