-- The reports of units, under the codes that they used.
SELECT * FROM ${pivot_measures} WHERE org_type IN ('CCG', 'SUB_ICB_LOC')
