-- The final codes that each code reaches, by a breadth-first search back from them.
WITH RECURSIVE links AS (
    SELECT DISTINCT giver, taker FROM ${succession_links} WHERE giver <> taker
), codes AS (
    SELECT DISTINCT unnest([giver, taker]) AS source_code FROM ${succession_links}
), reached(source_code, final_code, hops) USING KEY (source_code, final_code) AS (
    SELECT source_code, source_code, 0 FROM codes ANTI JOIN links ON source_code = giver
    UNION ALL
    SELECT DISTINCT giver, r.final_code, r.hops + 1
    FROM reached AS r
    JOIN links ON taker = r.source_code
    ANTI JOIN recurring.reached AS seen
      ON seen.source_code = giver AND seen.final_code = r.final_code
)
SELECT * FROM codes LEFT JOIN reached USING (source_code) WHERE source_code IS NOT NULL
