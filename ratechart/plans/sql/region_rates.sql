-- The rates of regions.
SELECT * FROM ${multilevel_rates} WHERE level = 'Region'
