-- Limits scaled by the mean moving range of z.
WITH scored AS (SELECT *, (rate - pbar) / sigma AS z FROM ${centred_unit_points}),
spread AS (
    SELECT a.current_code, avg(abs(a.z - b.z)) / 1.128 AS sigma_z
    FROM scored AS a
    JOIN scored AS b ON a.current_code = b.current_code AND a.point_no = b.point_no + 1
    GROUP BY ALL
)
SELECT current_code, snapshot_date, rate, pbar, z, sigma_z,
       pbar + 3 * sigma * sigma_z AS ucl, pbar - 3 * sigma * sigma_z AS lcl
FROM scored JOIN spread USING (current_code)
