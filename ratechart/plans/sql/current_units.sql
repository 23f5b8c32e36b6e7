-- Each different current unit once.
SELECT DISTINCT * EXCLUDE (org_kind, effective_to) FROM ${current_versions}
