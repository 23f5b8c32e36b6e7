-- The latest point of each series, and what it says.
SELECT level, org_name, org_code, mid_name, top_name, snapshot_date, rate, pbar, ucl, lcl,
       CASE outside WHEN 1 THEN 'high' WHEN -1 THEN 'low' ELSE 'common' END AS variation,
       CASE WHEN lcl > 2 / 3 + 1e-12 THEN 'pass' WHEN ucl < 2 / 3 - 1e-12 THEN 'fail'
            ELSE 'uncertain' END AS assurance,
       max(snapshot_date) FILTER (outside <> 0) OVER series AS last_signal_date,
       snapshot_date < max(snapshot_date) OVER () AS out_of_date
FROM ${judgeable_points}
WINDOW series AS (PARTITION BY level, org_name, org_code, mid_name, top_name)
QUALIFY snapshot_date = max(snapshot_date) OVER series
