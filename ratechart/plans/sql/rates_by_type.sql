-- The overall rate that each type of organisation implies.
SELECT *, numerator / nullif(denominator, 0) AS rate FROM ${totals_by_type}
