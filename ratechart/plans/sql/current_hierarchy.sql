-- The stored lookup of current units.
SELECT * FROM ${current_units}
