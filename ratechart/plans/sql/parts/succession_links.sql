-- The register of reorganisations with its codes in one spelling.
SELECT upper(rtrim(predecessor_code, ' ')) AS giver, upper(rtrim(successor_code, ' ')) AS taker,
       effective_date, split_share
FROM org_successions
