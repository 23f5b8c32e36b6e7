-- The charted reports with their figures as doubles.
SELECT * REPLACE (denominator::DOUBLE AS denominator, numerator::DOUBLE AS numerator)
FROM ${charted_reports}
