-- Runs of at least four snapshots with unchanged figures.
WITH figures AS (
    SELECT unit_code, snapshot_date, max(n) AS denominator, max(x) AS numerator
    FROM ${unit_figure_rows}
    GROUP BY ALL
    HAVING count(DISTINCT measure) = 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY unit_code ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY unit_code, denominator, numerator
                                   ORDER BY snapshot_date) AS run
    FROM figures
)
SELECT unit_code, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshot_count, denominator, numerator
FROM numbered
GROUP BY unit_code, denominator, numerator, run
HAVING snapshot_count >= 4
