-- The archived reports.
SELECT * FROM ${charted_reports}
