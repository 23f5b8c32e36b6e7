-- Each different feed row once.
SELECT DISTINCT * FROM ${stacked_feeds}
