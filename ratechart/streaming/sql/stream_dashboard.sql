-- Once all rows have arrived, the streamed table is the rebuilt one.
SELECT * FROM ${rate_dashboard}
