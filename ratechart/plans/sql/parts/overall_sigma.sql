-- An expression: the standard error of pbar2 for a denominator, or null where it has none.
CASE WHEN denominator <> 0 AND pbar2 * (1 - pbar2) / denominator >= 0
     THEN sqrt(pbar2 * (1 - pbar2) / denominator) END
