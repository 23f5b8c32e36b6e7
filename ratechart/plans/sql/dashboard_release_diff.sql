-- Today's dashboard beside the one built from the rows loaded before April 2023.
WITH known AS (SELECT * FROM ${timed_feed_rows} WHERE loaded_at < TIMESTAMP '2023-04-01'),
earlier AS (
    WITH feed_legacy AS (SELECT * FROM known), feed_current AS (SELECT * FROM known WHERE false)
    SELECT * FROM ${rate_dashboard}
)
SELECT n.level, n.org_name, n.org_code, n.mid_name, n.top_name, n.snapshot_date,
       CASE WHEN o.level IS NULL THEN 'added'
            WHEN n.denominator IS DISTINCT FROM o.denominator
              OR n.numerator IS DISTINCT FROM o.numerator THEN 'revised'
            ELSE 'same' END AS status,
       o.rate AS old_rate, n.rate AS new_rate, o.pbar AS old_pbar, n.pbar AS new_pbar
FROM ${rate_dashboard} AS n
LEFT JOIN earlier AS o
  ON n.level = o.level AND n.org_code = o.org_code AND n.snapshot_date = o.snapshot_date
 AND n.org_name IS NOT DISTINCT FROM o.org_name
 AND n.mid_name IS NOT DISTINCT FROM o.mid_name
 AND n.top_name IS NOT DISTINCT FROM o.top_name
