-- Changes on the month and on the year, and the rolling twelve-month rate.
WITH points AS ${month_end_points}
SELECT p.current_code, p.snapshot_date, p.rate,
       p.rate - max(b.rate) FILTER (b.month_no = p.month_no - 1) AS month_change,
       p.rate - max(b.rate) FILTER (b.month_no = p.month_no - 12) AS year_change,
       count(*) FILTER (b.month_no > p.month_no - 12) AS rolling_points,
       sum(b.x) FILTER (b.month_no > p.month_no - 12)
           / sum(b.n) FILTER (b.month_no > p.month_no - 12) AS rolling_rate
FROM points AS p
JOIN points AS b
  ON b.current_code = p.current_code AND b.month_no BETWEEN p.month_no - 12 AND p.month_no
GROUP BY p.current_code, p.snapshot_date, p.rate
