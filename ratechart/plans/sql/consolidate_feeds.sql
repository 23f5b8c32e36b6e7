-- Both feeds as one stored history.
SELECT * FROM ${stacked_feeds}
