-- A weighted least-squares line on each side of March 2020.
WITH timed AS (
    SELECT *, date_diff('month', DATE '2020-03-01', snapshot_date) AS t, t >= 0 AS is_post
    FROM ${month_end_points}
), centred AS (
    SELECT *, sum(n * t) OVER side / sum(n) OVER side AS mean_t,
           sum(x) OVER side / sum(n) OVER side AS mean_rate
    FROM timed
    WINDOW side AS (PARTITION BY current_code, is_post)
), lines AS (
    SELECT current_code, is_post, count(*) AS points,
           sum(n * (t - mean_t) * (rate - mean_rate)) / sum(n * pow(t - mean_t, 2)) AS slope,
           mean_rate - slope * mean_t AS intercept
    FROM centred
    GROUP BY current_code, is_post, mean_t, mean_rate
    HAVING points >= 6
)
SELECT current_code, pre.points + post.points AS point_count, pre.intercept, pre.slope,
       post.intercept - pre.intercept AS level_change, post.slope - pre.slope AS slope_change
FROM lines AS pre JOIN lines AS post USING (current_code)
WHERE post.is_post AND NOT pre.is_post
