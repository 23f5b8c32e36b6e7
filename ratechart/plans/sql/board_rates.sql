-- The rates of boards.
SELECT * FROM ${multilevel_rates} WHERE level = 'ICB'
