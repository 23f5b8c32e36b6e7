"""Drill down from a board's rate to unit-level contributions and shortfalls against a target."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS
from ratechart.functions.proportions import as_double, limit_direction, pooled_rate
from ratechart.operators.joins import join_null_safe
from ratechart.operators.p_charts import assign_phases, p_chart
from ratechart.operators.rates import sum_figures, filter_valid_points, with_rate
from ratechart.sources.tables import materialize
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def signal_contributors(
    restated: DataFrame,
    parent_cols: Sequence[str],
    member_col: str,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Decompose each of a parent's published out-of-limit points into member contributions.

    own_effect comes from a member deviating from its own centre line, which also happens when one
    of its measures is missing. standing_effect comes from that line differing from the parent's, so
    it only shifts the parent when members grow or fail to report. Summed over all members, the two
    effects equal the parent's deviation from its centre line.

    Args:
        restated: All rows that the dashboard aggregates into the parents, even incomplete ones.
        parent_cols: Key columns that identify a parent's series in the dashboard.
    """
    member_totals = sum_figures(restated, [*parent_cols, member_col, "snapshot_date"])
    members = materialize(with_rate(assign_phases(member_totals, spec.cutover)))
    parents = with_rate(sum_figures(members, [*parent_cols, "phase", "snapshot_date"]))
    signals = p_chart(parents, [*parent_cols, "phase"], spec).select(
        *parent_cols,
        "snapshot_date",
        limit_direction().alias("direction"),
        (F.col("rate") - F.col("pbar")).alias("departure"),
        F.col("pbar").alias("parent_pbar"),
        as_double("denominator").alias("parent_size"),
    )
    signals = signals.filter(F.col("direction").isNotNull())
    members_with_pbar = members.withColumn(
        "pbar", pooled_rate(Window.partitionBy(member_col, *parent_cols, "phase"))
    )
    weight, contribution = (
        F.zeroifnull(as_double(name)) / F.col("parent_size") for name in MEASURE_COLUMNS
    )
    member_pbar = F.coalesce("pbar", "parent_pbar")
    return join_null_safe(
        members_with_pbar, signals, [*parent_cols, "snapshot_date"]
    ).select(
        *parent_cols,
        "snapshot_date",
        "direction",
        "departure",
        member_col,
        "rate",
        (contribution - weight * member_pbar).alias("own_effect"),
        (weight * (member_pbar - F.col("parent_pbar"))).alias("standing_effect"),
    )


def with_shortfall(points: DataFrame, target: Fraction) -> DataFrame:
    """Return the valid points with shortfall, the numerator increase needed to reach the target.

    The target is a Fraction and the gap is computed exactly, so an on-target point has no shortfall.
    """
    scaled_gap = (
        F.col("denominator") * target.numerator
        - F.col("numerator") * target.denominator
    )
    shortfall = F.ceil(as_double(scaled_gap) / target.denominator)
    return filter_valid_points(points).withColumn(
        "shortfall", F.greatest(shortfall, F.lit(0))
    )
