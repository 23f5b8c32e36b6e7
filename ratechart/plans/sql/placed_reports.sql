-- The restated reports, with their repeats counted.
SELECT org_type, org_code, snapshot_date, denominator, numerator, current_code, count(*) AS copies,
       leaf_code, leaf_name, mid_code, mid_name, top_code, top_name
FROM ${restate_codes}
GROUP BY ALL
