-- The three series in which each current unit counts.
SELECT unnest(${unit_series}, recursive := true), leaf_code FROM ${current_units}
