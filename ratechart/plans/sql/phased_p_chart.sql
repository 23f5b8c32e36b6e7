-- A preview has the rows of the published table.
SELECT * FROM ${rate_dashboard}
