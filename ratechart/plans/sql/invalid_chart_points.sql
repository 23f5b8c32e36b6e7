-- Each point once for every problem that leaves its arithmetic undefined.
WITH judged AS (
    SELECT *, [
        CASE WHEN n = 0 THEN 'zero_denominator' END,
        CASE WHEN sum(n) OVER (PARTITION BY series) = 0 OR pbar2 NOT BETWEEN 0 AND 1
             THEN 'invalid_overall_centre' END,
        CASE WHEN phase IS NOT NULL
              AND (sum(n) OVER (PARTITION BY series, phase) = 0 OR pbar NOT BETWEEN 0 AND 1)
             THEN 'invalid_phase_centre' END
    ] AS problems
    FROM ${series_lines}
)
SELECT series.*, snapshot_date, unnest(list_distinct(problems)) AS problem, denominator, numerator
FROM judged
