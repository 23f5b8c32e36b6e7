"""Small-count suppression, with minimal secondary suppression against disclosure by differencing.

If exactly one value among a parent and its children is suppressed, it can be derived from the
rest. On a tree, dynamic programming finds the minimum-cost suppression pattern exactly. A
bottom-up pass computes each node's marginal cost: the extra amount suppressed in its subtree when
the node is suppressed rather than published. This depends only on its two lowest-cost children, so
siblings never need to be collected. A top-down pass then selects the nodes to suppress.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import TOTAL_TYPE
from ratechart.functions.proportions import as_double
from ratechart.operators.joins import join_null_safe
from ratechart.operators.rates import sum_figures
from ratechart.sources.tables import materialize


def suppress_small_counts(
    df: DataFrame, levels: Mapping[str, str], threshold: int = 8
) -> DataFrame:
    """Sum numerator per date at each level, and add the small and withheld flags.

    A sum is small if it lies strictly between 0 and `threshold`. Suppressed rows have a null
    numerator and are chosen to minimise the total absolute value suppressed per date.

    Args:
        levels: Mapping of level label to code column, ordered from the top level down.
    """
    code_cols = list(levels.values())
    is_small = (F.col("numerator") > 0) & (F.col("numerator") < threshold)

    def with_cost(sums: DataFrame, cost_reduction: Column) -> DataFrame:
        cost = F.when(is_small, -math.inf).otherwise(
            F.abs(as_double("numerator")) - cost_reduction
        )
        return materialize(sums.withColumn("cost", cost))

    level_dfs = [
        with_cost(
            sum_figures(df, ["snapshot_date", *code_cols], ["numerator"]), F.lit(0)
        )
    ]
    for depth in reversed(range(1, len(code_cols))):
        # A suppressed parent needs only one suppressed child. This either saves the cost of a
        # second child or, if no child would otherwise be suppressed, adds the cost of the first.
        second_cost = F.greatest(F.coalesce("second.cost", F.lit(math.inf)), F.lit(0.0))
        parents = _aggregate_parents(
            level_dfs[0], ["snapshot_date", *code_cols[:depth]], code_cols[depth]
        )
        level_dfs.insert(
            0, with_cost(parents, F.least(second_cost, -F.col("first.cost")))
        )

    flagged_dfs = [level_dfs[0].withColumn("withheld", F.col("cost") < 0)]
    for depth in range(1, len(code_cols)):
        parent_keys = ["snapshot_date", *code_cols[:depth]]
        flagged_dfs.append(
            _suppress_children(
                flagged_dfs[-1], level_dfs[depth], parent_keys, code_cols[depth]
            )
        )

    *upper_levels, result = (
        level_df.withColumn("level", F.lit(name))
        for name, level_df in zip(levels, flagged_dfs)
    )
    for level_df in upper_levels:
        result = result.unionByName(level_df, allowMissingColumns=True)
    masked_numerator = F.when(~F.col("withheld"), F.col("numerator").cast(TOTAL_TYPE))
    return result.select(
        "level",
        *code_cols,
        "snapshot_date",
        is_small.alias("small"),
        "withheld",
        masked_numerator.alias("numerator"),
    )


def _cost_sort_key(code_col: str) -> Column:
    return F.struct("cost", F.col(code_col).alias("code"))


def _aggregate_parents(
    children: DataFrame, parent_keys: Sequence[str], code_col: str
) -> DataFrame:
    """Return each parent's total and its two lowest-cost children."""
    # Spark applies the row_number limit within each task, before the shuffle.
    cost_rank = F.row_number().over(
        Window.partitionBy(*parent_keys).orderBy("cost", code_col)
    )
    lowest_cost_children = (
        children.withColumn("place", cost_rank)
        .filter(F.col("place") <= 2)
        .groupBy(*parent_keys)
        .agg(
            F.min(_cost_sort_key(code_col)).alias("first"),
            F.min(F.when(F.col("place") == 2, _cost_sort_key(code_col))).alias(
                "second"
            ),
        )
    )
    return join_null_safe(
        sum_figures(children, parent_keys, ["numerator"]),
        lowest_cost_children,
        parent_keys,
    )


def _suppress_children(
    parents: DataFrame, children: DataFrame, parent_keys: Sequence[str], code_col: str
) -> DataFrame:
    """Add the withheld flag to the children.

    For each parent, suppress either no children, or the required ones plus all with negative cost.
    """
    pair_reduces_cost = F.col("first.cost") + F.col("second.cost") < 0
    cutoff = F.when(F.col("withheld"), F.col("first")).when(
        pair_reduces_cost, F.col("second")
    )
    parent_cutoffs = parents.select(*parent_keys, cutoff.alias("last_needed"))
    should_suppress = (_cost_sort_key(code_col) <= F.col("last_needed")) | (
        F.col("cost") < 0
    )
    return (
        join_null_safe(
            children,
            parent_cutoffs.filter(F.col("last_needed").isNotNull()),
            parent_keys,
            "left",
        )
        .withColumn("withheld", F.col("last_needed").isNotNull() & should_suppress)
        .drop("last_needed")
    )
