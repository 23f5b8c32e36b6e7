-- The rows in which a named unit gives a denominator (n) or a numerator (x) for a date.
SELECT *, upper(rtrim(org_code, ' ')) AS unit_code,
       CASE WHEN measure = 'ESTIMATE_65_PLUS' THEN measure_value END AS n,
       CASE WHEN measure = 'REGISTER_65_PLUS' THEN measure_value END AS x
FROM ${feed_rows}
WHERE org_type IN ('CCG', 'SUB_ICB_LOC') AND measure IN ('ESTIMATE_65_PLUS', 'REGISTER_65_PLUS')
  AND org_code IS NOT NULL AND snapshot_date IS NOT NULL AND measure_value IS NOT NULL
