-- The links that only the crosswalk has, or only the register as it stood in March 2024, and those
-- that the register cannot judge.
WITH RECURSIVE known AS (
    SELECT * FROM ${succession_links} WHERE coalesce(effective_date <= DATE '2024-03-31', true)
), links AS (
    SELECT DISTINCT giver, taker, effective_date AS day FROM known WHERE giver <> taker
), dated AS (
    SELECT *, (SELECT coalesce(max(e.day), DATE '-infinity') FROM links AS e
               WHERE e.giver = l.giver AND e.day < l.day) AS previous_day
    FROM links AS l
    WHERE day IS NOT NULL
), arrivals(source_code, code, since) AS (
    SELECT giver, taker, day FROM dated
    UNION
    SELECT source_code, taker, day
    FROM arrivals JOIN dated ON giver = code AND day > since AND previous_day <= since
), derived AS (
    SELECT source_code, code AS current_code
    FROM arrivals ANTI JOIN dated ON giver = code AND day > since
    UNION
    SELECT code, code
    FROM (SELECT unnest([giver, taker]) AS code FROM known) ANTI JOIN dated ON giver = code
), doubts AS (
    SELECT source_code, min(if(day IS NULL, 'undated', 'unresolved')) AS doubt
    FROM (FROM arrivals UNION ALL SELECT giver, giver, NULL FROM links)
    JOIN links ON giver = code AND (day IS NULL OR day = since)
    GROUP BY ALL
), kept AS (
    SELECT upper(rtrim(source_code, ' ')) AS source_code,
           upper(rtrim(current_code, ' ')) AS current_code
    FROM code_crosswalk
    WHERE COLUMNS(*) IS NOT NULL
), differences AS (
    SELECT *, 'crosswalk' AS listed_in FROM (FROM kept EXCEPT FROM derived)
    UNION ALL
    SELECT *, 'register' FROM (FROM derived EXCEPT FROM kept)
)
SELECT source_code, current_code, listed_in, coalesce(doubt, 'disagrees') AS status
FROM differences SEMI JOIN kept USING (source_code) SEMI JOIN derived USING (source_code)
LEFT JOIN doubts USING (source_code)
