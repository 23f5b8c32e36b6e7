"""Test that small-count suppression prevents disclosure by differencing at minimum cost."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pandas as pd

from ratechart.operators.suppression import suppress_small_counts
from tests.building import make_df, month_end

LEVELS = {"Region": "top_code", "ICB": "mid_code", "Sub ICB": "leaf_code"}
CODES = list(LEVELS.values())


def sums_per_date(rows) -> dict[object, Counter]:
    """Return the totals for each date, keyed by hierarchy path from the top level."""
    sums = defaultdict(Counter)
    for day, *path, count in rows:
        for depth in (1, 2, 3):
            sums[day][tuple(path[:depth])] += count
    return sums


def is_safe(sums: Counter, suppressed: set) -> bool:
    suppressed_per_group = Counter(path[:-1] for path in suppressed) + Counter(
        suppressed
    )
    exposed = any(suppressed_per_group[path] == 1 for path in sums if len(path) < 3)
    return not exposed and all(
        path in suppressed for path, count in sums.items() if 0 < count < 8
    )


def suppressed_per_date(result_rows, sums: dict) -> dict[object, set]:
    suppressed = defaultdict(set)
    assert len(result_rows) == sum(map(len, sums.values()))
    for row in result_rows:
        path = tuple(row[code] for code in CODES[: list(LEVELS).index(row.level) + 1])
        count = sums[row.snapshot_date][path]
        assert row.small == (0 < count < 8)
        assert (
            row.numerator is None
            if row.withheld
            else abs(float(row.numerator) - count) < 1e-6
        )
        if row.withheld:
            suppressed[row.snapshot_date].add(path)
    return suppressed


def test_suppression_cost_matches_brute_force_minimum(spark):
    rng = Random(0)
    leaves = list(product(["T"], ["M1", "M2", None], "abc"))
    rows = [
        (month_end(month), *leaf, rng.choice([-9, -1, 0, 3, 7, 8, 9, 15, 40, 100, 300]))
        for month in range(250)
        for leaf in rng.sample(leaves, rng.randint(1, 6))
    ]
    schema = f"snapshot_date date, {' string, '.join(CODES)} string, numerator int"
    sums = sums_per_date(rows)
    result_rows = suppress_small_counts(make_df(spark, rows, schema), LEVELS).collect()
    suppressed = suppressed_per_date(result_rows, sums)
    for day, counts in sums.items():
        choices = product(*([(), (path,)] for path in counts))
        safe_sets = [
            cells
            for choice in choices
            if is_safe(counts, cells := set(sum(choice, ())))
        ]
        costs = [sum(abs(counts[path]) for path in cells) for cells in safe_sets]
        assert costs[safe_sets.index(suppressed[day])] == min(costs)
        assert bool(suppressed[day]) == (set() not in safe_sets)
