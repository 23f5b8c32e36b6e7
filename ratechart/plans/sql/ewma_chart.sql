-- The moving average and its variance, with the recursions written out as sums.
WITH points AS ${centred_unit_points},
smoothed AS (
    SELECT p.current_code, p.snapshot_date, p.rate, p.pbar,
           p.pbar + sum(0.2 * pow(0.8, p.point_no - b.point_no) * (b.rate - b.pbar)) AS ewma,
           3 * sqrt(sum(0.04 * pow(0.64, p.point_no - b.point_no) * b.sigma * b.sigma)) AS width
    FROM points AS p
    JOIN points AS b ON b.current_code = p.current_code AND b.point_no <= p.point_no
    GROUP BY p.current_code, p.snapshot_date, p.rate, p.pbar
)
SELECT * EXCLUDE (width), pbar + width AS ucl, pbar - width AS lcl,
       CASE WHEN ewma > ucl THEN 1 WHEN ewma < lcl THEN -1 ELSE 0 END AS outside
FROM smoothed
