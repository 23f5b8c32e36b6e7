-- The number of rows, and of repeats, per feed, date and first fault.
SELECT feed, snapshot_date,
       CASE WHEN snapshot_date IS NULL
              OR coalesce(trim(org_type, ' '), '') = ''
              OR coalesce(trim(org_code, ' '), '') = ''
              OR coalesce(trim(measure, ' '), '') = '' THEN 'missing_key'
            WHEN org_type NOT IN ('CCG', 'SUB_ICB_LOC', 'STP', 'ICB', 'REGION',
                                  'COUNTRY_RESPONSIBILITY') THEN 'unknown_type'
            WHEN NOT regexp_full_match(
                measure, '(ESTIMATE|REGISTER|LIST_SIZE|CARE_HOME|REFERRALS|REVIEWS)_65_PLUS'
            ) THEN 'unknown_measure'
            WHEN snapshot_date <> last_day(snapshot_date) THEN 'off_cycle'
            WHEN measure_value IS NULL THEN 'missing_value'
            WHEN measure_value < 0 THEN 'negative_value'
            WHEN measure = 'ESTIMATE_65_PLUS' AND measure_value = 0 THEN 'zero_denominator'
            ELSE 'ok' END AS status,
       count(*) AS row_count,
       count(*) - count(DISTINCT (org_type, org_code, measure, measure_value)) AS repeated_rows
FROM ${feed_rows}
GROUP BY ALL
