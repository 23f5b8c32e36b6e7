-- The feed rows sent by units.
SELECT * FROM ${stacked_feeds} WHERE org_type IN ('CCG', 'SUB_ICB_LOC')
