-- Both feeds as one history.
SELECT * EXCLUDE (feed) FROM ${feed_rows}
