-- The versions that were valid at the start of April 2023.
SELECT org_type, org_code, measure, measure_value, snapshot_date
FROM ${feed_value_history}
WHERE valid_from <= TIMESTAMP '2023-04-01'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-04-01')
