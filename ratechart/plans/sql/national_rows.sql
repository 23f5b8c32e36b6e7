-- The feed rows reported for the whole country.
SELECT * FROM ${stacked_feeds} WHERE org_type = 'COUNTRY_RESPONSIBILITY'
