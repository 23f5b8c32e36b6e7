-- Counts over every seven successive days of loading.
SELECT loaded_at::DATE - days_back::INT AS window_start, org_type, count(*) AS row_count,
       count(DISTINCT org_code) AS reporter_count,
       count(*) FILTER (loaded_at::DATE - snapshot_date > 30) AS late_rows,
       count(*) FILTER (measure_value IS NULL) AS null_values
FROM (SELECT *, unnest(range(7)) AS days_back FROM feed_current WHERE loaded_at IS NOT NULL)
GROUP BY ALL
