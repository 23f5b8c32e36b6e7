-- The cells that are over five times every neighbour that they have in time.
WITH cells AS (
    SELECT org_type, org_code, measure, snapshot_date,
           max(measure_value) AS largest_value, min(measure_value) AS smallest_value,
           [replace(replace(org_type, 'SUB_ICB_LOC', 'CCG'), 'ICB', 'STP'), org_code, measure]
               AS series
    FROM ${feed_rows}
    WHERE COLUMNS(*) IS NOT NULL AND measure_value > 0
    GROUP BY ALL
), days AS (
    SELECT series, snapshot_date, max(largest_value) AS value FROM cells GROUP BY ALL
), neighbours AS (
    SELECT series, snapshot_date,
           lag(value) OVER in_order AS previous_value, lead(value) OVER in_order AS next_value
    FROM days
    WINDOW in_order AS (PARTITION BY series ORDER BY snapshot_date)
)
SELECT * EXCLUDE (series), largest_value / greatest(previous_value, next_value) AS times_neighbours
FROM cells JOIN neighbours USING (series, snapshot_date)
WHERE times_neighbours > 5
