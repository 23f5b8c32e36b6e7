-- The reported national rates.
SELECT * FROM ${multilevel_rates} WHERE level = 'National'
