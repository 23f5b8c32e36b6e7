-- The feed rows of the first phase.
SELECT * FROM ${stacked_feeds} WHERE snapshot_date < DATE '2020-03-01'
