-- Phase lines paired with the rows of that phase of every series that has the same code.
WITH paired AS (
    SELECT t.level, t.org_name, t.org_code, t.mid_name, t.top_name, pbar,
           snapshot_date, c.denominator, c.numerator, rate, pbar2, ucl2, lcl2
    FROM ${phase_totals} AS t
    JOIN (SELECT *, ${phase} AS phase FROM ${overall_chart_by_code}) AS c USING (org_code, phase)
)
SELECT DISTINCT level, org_name, org_code, mid_name, top_name,
       pbar, pbar + 3 * ${sigma} AS ucl, pbar - 3 * ${sigma} AS lcl,
       snapshot_date, denominator, numerator, rate, pbar2, ucl2, lcl2
FROM paired
