-- Each report followed, portion by portion, through every later reorganisation.
WITH RECURSIVE stated AS (
    SELECT giver, taker, effective_date, max(coalesce(split_share, 1)) AS share
    FROM ${succession_links}
    WHERE giver <> taker AND effective_date IS NOT NULL AND coalesce(split_share, 1) > 0
    GROUP BY ALL
), links AS (
    SELECT giver, taker, effective_date,
           share / sum(share) OVER (PARTITION BY giver, effective_date) AS fraction,
           (SELECT coalesce(max(e.effective_date), DATE '-infinity') FROM stated AS e
            WHERE e.giver = s.giver AND e.effective_date < s.effective_date) AS previous_date
    FROM stated AS s
), portions(code, since, snapshot_date, n, x) AS (
    SELECT upper(rtrim(org_code, ' ')), snapshot_date, snapshot_date,
           denominator::DOUBLE, numerator::DOUBLE
    FROM ${unit_reports}
    WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT taker, effective_date, snapshot_date, n * fraction, x * fraction
    FROM portions JOIN links ON giver = code AND effective_date > since AND previous_date <= since
)
SELECT code AS final_code, snapshot_date, sum(n) AS denominator, sum(x) AS numerator,
       sum(x) / nullif(sum(n), 0) AS rate
FROM portions ANTI JOIN links ON giver = code AND effective_date > since
GROUP BY ALL
