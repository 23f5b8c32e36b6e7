-- Each published series and phase once.
SELECT DISTINCT series.*, phase
FROM ${series_points}
WHERE series.org_code IS NOT NULL AND phase IS NOT NULL
