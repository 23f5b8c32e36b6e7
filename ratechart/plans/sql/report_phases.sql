-- The phase of each charted report.
SELECT org_type, org_code, snapshot_date, ${phase} AS phase FROM ${charted_reports}
