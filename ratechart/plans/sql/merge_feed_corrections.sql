-- The value of each cell that remains after all corrections.
WITH cells AS (
    SELECT org_type, org_code, measure, snapshot_date, max(measure_value) AS measure_value
    FROM ${feed_rows}
    WHERE COLUMNS(['org_type', 'org_code', 'measure', 'snapshot_date']) IS NOT NULL
    GROUP BY ALL
), decisions AS ${stream_correction_state}
SELECT *, 'feed' AS origin, NULL::BIGINT AS correction_id
FROM cells ANTI JOIN decisions USING (org_type, org_code, measure, snapshot_date)
UNION ALL
SELECT org_type, org_code, measure, snapshot_date, decisions.measure_value,
       CASE WHEN cells.org_code IS NULL THEN 'inserted' ELSE 'updated' END, correction_id
FROM decisions LEFT JOIN cells USING (org_type, org_code, measure, snapshot_date)
WHERE NOT deleted
