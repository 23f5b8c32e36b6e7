-- The current units under everyday column names.
SELECT *
FROM ${current_units} AS u(unit_code, unit_name, board_code, board_name, region_code, region_name)
