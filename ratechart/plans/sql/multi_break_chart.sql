-- The chart with a new phase at the cutover and at each of a code's own breaks.
WITH points AS (
    SELECT *, upper(rtrim(series.org_code, ' ')) AS code
    FROM ${series_points}
    WHERE series.org_code IS NOT NULL AND snapshot_date IS NOT NULL
), breaks AS (
    SELECT upper(rtrim(org_code, ' ')) AS code, break_date FROM chart_breaks
    UNION
    SELECT code, DATE '2020-03-01' FROM points
), numbered AS (
    SELECT *, 1 + (SELECT count(*) FROM breaks AS b
                   WHERE b.code = p.code AND b.break_date < p.snapshot_date)::INT AS phase_no
    FROM points AS p ANTI JOIN breaks ON breaks.code = p.code AND break_date = snapshot_date
), centred AS (
    SELECT series.*, snapshot_date, phase_no, denominator, numerator, rate,
           sum(x) OVER pool / nullif(sum(n) OVER pool, 0) AS pbar
    FROM numbered
    WINDOW pool AS (PARTITION BY series, phase_no)
)
SELECT *, pbar + 3 * ${sigma} AS ucl, pbar - 3 * ${sigma} AS lcl FROM centred
