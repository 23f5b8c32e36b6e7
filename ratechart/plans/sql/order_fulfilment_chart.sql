-- The phased chart of the monthly share of fulfilled orders.
WITH placed AS (
    SELECT r_name, n_name, c_mktsegment, n_nationkey IS NOT NULL AS has_nation,
           last_day(o_orderdate::DATE) AS snapshot_date, o_orderstatus
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
), counts AS (
    SELECT level,
           CASE WHEN level <> 'total' THEN r_name END AS region_name,
           CASE WHEN level IN ('leaf', 'mid') THEN n_name END AS nation_name,
           CASE WHEN level = 'leaf' THEN c_mktsegment END AS segment,
           snapshot_date,
           count(*) AS denominator, count(*) FILTER (o_orderstatus = 'F') AS numerator
    FROM (SELECT *, unnest(['leaf', 'mid', 'top', 'total']) AS level FROM placed)
    WHERE has_nation OR level = 'total'
    GROUP BY ALL
), centred AS (
    SELECT *, numerator / denominator AS rate,
           sum(numerator) OVER side / sum(denominator) OVER side AS pbar,
           sum(numerator) OVER whole / sum(denominator) OVER whole AS pbar2
    FROM counts
    WINDOW whole AS (PARTITION BY level, region_name, nation_name, segment),
           side AS (PARTITION BY level, region_name, nation_name, segment,
                    sign(snapshot_date - DATE '1998-03-31'))
)
SELECT * EXCLUDE (pbar2),
       pbar + 3 * sqrt(pbar * (1 - pbar) / denominator) AS ucl,
       pbar - 3 * sqrt(pbar * (1 - pbar) / denominator) AS lcl,
       pbar2,
       pbar2 + 3 * sqrt(pbar2 * (1 - pbar2) / denominator) AS ucl2,
       pbar2 - 3 * sqrt(pbar2 * (1 - pbar2) / denominator) AS lcl2
FROM centred
WHERE snapshot_date <> DATE '1998-03-31'
