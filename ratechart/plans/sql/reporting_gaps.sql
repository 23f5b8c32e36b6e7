-- The runs of incomplete months between a unit's complete ones.
WITH complete AS (
    SELECT unit_code, date_trunc('month', snapshot_date)::DATE AS reported
    FROM ${unit_figure_rows}
    GROUP BY ALL
    HAVING count(DISTINCT measure) = 2
), successive AS (
    SELECT *, lead(reported) OVER (PARTITION BY unit_code ORDER BY reported) AS resumed
    FROM complete
)
SELECT unit_code, (reported + INTERVAL 1 MONTH)::DATE AS first_month,
       (resumed - INTERVAL 1 MONTH)::DATE AS last_month,
       (date_diff('month', reported, resumed) - 1)::INT AS month_count
FROM successive
WHERE month_count > 0
