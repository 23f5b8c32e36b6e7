-- The reports behind the dashboard.
SELECT * FROM ${pivot_measures} WHERE org_type IN ('CCG', 'SUB_ICB_LOC', 'COUNTRY_RESPONSIBILITY')
