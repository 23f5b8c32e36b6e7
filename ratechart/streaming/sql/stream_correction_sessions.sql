-- Each reporter's bursts of messages, which a pause of over 30 minutes ends.
WITH messages AS (
    SELECT DISTINCT correction_id, org_code, issued_at, change_type, snapshot_date
    FROM feed_corrections
    WHERE org_code IS NOT NULL
), paused AS (
    SELECT *, issued_at > lag(issued_at) OVER (PARTITION BY org_code ORDER BY issued_at)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY org_code ORDER BY issued_at) AS burst
    FROM paused
)
SELECT org_code, min(issued_at) AS started_at, max(issued_at) AS ended_at,
       count(*) AS message_count,
       count(*) FILTER (change_type = 'DELETE') AS delete_count,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
FROM numbered
GROUP BY org_code, burst
