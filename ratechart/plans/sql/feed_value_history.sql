-- The successive versions of each cell.
WITH loads AS (
    SELECT {org_type: org_type, org_code: org_code, measure: measure, snapshot_date: snapshot_date}
               AS cell,
           loaded_at, max(measure_value) AS measure_value
    FROM ${timed_feed_rows}
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM loads
    QUALIFY measure_value IS DISTINCT FROM
            lag(measure_value) OVER (PARTITION BY cell ORDER BY loaded_at)
)
SELECT cell.*, row_number() OVER arrival AS version_no, measure_value,
       loaded_at AS valid_from, lead(loaded_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY cell ORDER BY loaded_at)
