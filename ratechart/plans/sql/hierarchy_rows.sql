-- The columns of the hierarchy that the dashboard reads.
SELECT leaf_code, leaf_name, mid_code, mid_name, top_code, top_name, org_kind, effective_to
FROM org_hierarchy
