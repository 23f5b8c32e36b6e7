-- Staging does not change the published table.
SELECT * FROM ${rate_dashboard}
