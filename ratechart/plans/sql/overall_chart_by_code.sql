-- Whole-history lines paired with the points of every series that has the same code.
WITH paired AS (
    SELECT t.level, t.org_name, t.org_code, t.mid_name, t.top_name, pbar AS pbar2,
           r.snapshot_date, r.denominator, r.numerator, r.rate
    FROM ${series_totals} AS t
    LEFT JOIN ${multilevel_rates} AS r USING (org_code)
)
SELECT DISTINCT level, org_name, org_code, mid_name, top_name,
       pbar2, pbar2 + 3 * ${overall_sigma} AS ucl2, pbar2 - 3 * ${overall_sigma} AS lcl2,
       snapshot_date, denominator, numerator, rate
FROM paired
