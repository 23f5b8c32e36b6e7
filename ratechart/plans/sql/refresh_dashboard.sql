-- The dashboard of the corrected feeds, which stand in here for the two feed tables.
WITH decisions AS ${stream_correction_state},
untouched AS (
    SELECT * FROM ${feed_rows} AS f
    ANTI JOIN decisions USING (org_type, org_code, measure, snapshot_date)
)
SELECT * FROM (
    WITH feed_legacy AS (SELECT * FROM untouched),
         feed_current AS (SELECT * FROM decisions WHERE NOT deleted)
    SELECT * FROM ${rate_dashboard}
)
