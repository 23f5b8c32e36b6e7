-- The rates of units.
SELECT * FROM ${multilevel_rates} WHERE level = 'Sub ICB'
