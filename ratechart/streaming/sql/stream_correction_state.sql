-- The message that each cell obeys, and how many it has received.
WITH messages AS (
    SELECT DISTINCT org_type, org_code, measure, snapshot_date, correction_id, issued_at,
           change_type = 'DELETE' AS deleted,
           CASE WHEN change_type = 'UPSERT' THEN measure_value END AS measure_value
    FROM feed_corrections
    WHERE change_type IN ('UPSERT', 'DELETE')
      AND COLUMNS(['org_type', 'org_code', 'measure', 'snapshot_date']) IS NOT NULL
)
SELECT *, count(*) OVER cell AS message_count
FROM messages
WINDOW cell AS (PARTITION BY org_type, org_code, measure, snapshot_date)
QUALIFY row_number() OVER (cell ORDER BY issued_at DESC, correction_id DESC) = 1
