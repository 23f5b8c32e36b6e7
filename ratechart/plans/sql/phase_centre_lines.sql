-- The pooled rate of each series overall, before the cutover and after it.
SELECT series.*, pool AS phase, count(*) AS point_count, sum(n)::DOUBLE AS denominator,
       sum(x)::DOUBLE AS numerator, sum(x) / nullif(sum(n), 0) AS pbar
FROM (SELECT *, unnest(['all', phase]) AS pool FROM ${series_points})
WHERE pool IS NOT NULL
GROUP BY series, pool
