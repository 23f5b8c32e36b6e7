-- Each return's first estimate beside its first register.
WITH firsts AS (
    SELECT org_type, org_code, snapshot_date, measure, measure_value, loaded_at
    FROM feed_current
    WHERE COLUMNS(['org_type', 'org_code', 'snapshot_date', 'measure_value', 'loaded_at'])
          IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org_type, org_code, snapshot_date, measure
                               ORDER BY loaded_at, measure_value DESC) = 1
)
SELECT org_type, org_code, snapshot_date,
       n.measure_value AS denominator, x.measure_value AS numerator,
       CASE WHEN n.loaded_at IS NULL THEN 'no_estimate'
            WHEN x.loaded_at IS NULL THEN 'no_register'
            WHEN x.loaded_at BETWEEN n.loaded_at - INTERVAL 24 HOUR
                                 AND n.loaded_at + INTERVAL 24 HOUR THEN 'paired'
            ELSE 'delayed' END AS status,
       CASE WHEN status IN ('paired', 'delayed') THEN greatest(n.loaded_at, x.loaded_at) END
           AS completed_at,
       numerator / nullif(denominator, 0) AS first_rate
FROM (SELECT * FROM firsts WHERE measure = 'ESTIMATE_65_PLUS') AS n
FULL JOIN (SELECT * FROM firsts WHERE measure = 'REGISTER_65_PLUS') AS x
USING (org_type, org_code, snapshot_date)
