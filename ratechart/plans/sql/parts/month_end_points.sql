-- The unit points dated on a month's last day.
SELECT * FROM ${unit_points} WHERE snapshot_date = last_day(snapshot_date)
