-- The published points that have a rate and limits, with the side on which they lie outside.
SELECT *, CASE WHEN rate > ucl + 1e-12 THEN 1 WHEN rate < lcl - 1e-12 THEN -1 ELSE 0 END AS outside
FROM ${rate_dashboard}
WHERE rate IS NOT NULL AND ucl IS NOT NULL
