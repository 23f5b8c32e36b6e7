-- An expression: the standard error of pbar for a denominator, or null where it has none.
CASE WHEN denominator <> 0 AND pbar * (1 - pbar) / denominator >= 0
     THEN sqrt(pbar * (1 - pbar) / denominator) END
