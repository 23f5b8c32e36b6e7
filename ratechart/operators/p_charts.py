"""p-charts with pooled centre lines and binomial limits based on each point's denominator.

Centre lines use window aggregates rather than a groupBy and join, so a chart needs one shuffle and
one sort regardless of how many centre lines it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS
from ratechart.functions.codes import normalize_code
from ratechart.functions.dates import is_after, is_before, phase_of
from ratechart.functions.proportions import (
    binomial_sigma,
    control_limits,
    pooled_rate,
    ratio,
)
from ratechart.operators.joins import join_splittable
from ratechart.operators.series import month_window
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def with_limits(
    points: DataFrame, spec: ChartSpec = DEFAULT_SPEC, suffix: str = ""
) -> DataFrame:
    """Add control limits ucl and lcl around pbar. `suffix` applies to all three column names."""
    centre_col = f"pbar{suffix}"
    width = spec.sigmas * binomial_sigma(centre_col, on_invalid=spec.on_invalid)
    return points.withColumns(control_limits(centre_col, width, suffix))


def p_chart(
    points: DataFrame,
    group_keys: Sequence[str],
    spec: ChartSpec = DEFAULT_SPEC,
    suffix: str = "",
) -> DataFrame:
    """Add the centre line pbar, pooled by `group_keys`, and its control limits ucl and lcl."""
    centre_line = pooled_rate(
        Window.partitionBy(*group_keys), on_invalid=spec.on_invalid
    )
    return with_limits(points.withColumn(f"pbar{suffix}", centre_line), spec, suffix)


def assign_phases(points: DataFrame, cutover: date) -> DataFrame:
    """Add the phase column, dropping points whose date is null or equal to the cutover."""
    with_phase = points.withColumn("phase", phase_of("snapshot_date", cutover))
    return with_phase.filter(F.col("phase").isNotNull())


def phased_p_chart(
    points: DataFrame, series_keys: Sequence[str], spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add pbar2, ucl2 and lcl2 over the full history, and pbar, ucl and lcl within each phase.

    Points without a phase are excluded from the result but still contribute to pbar2.
    """
    series_rate = partial(
        pooled_rate, Window.partitionBy(*series_keys), on_invalid=spec.on_invalid
    )
    is_pre = is_before("snapshot_date", spec.cutover)
    is_post = is_after("snapshot_date", spec.cutover)
    with_pbar = points.withColumns(
        {
            "pbar2": series_rate(),
            "pbar": F.when(is_pre, series_rate(is_pre)).when(
                is_post, series_rate(is_post)
            ),
        }
    )
    return with_limits(
        with_limits(assign_phases(with_pbar, spec.cutover), spec), spec, suffix="2"
    )


def centre_lines(points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group, with point_count, the measure totals and their ratio pbar."""
    totals = points.groupBy(*group_keys).agg(
        F.count("*").alias("point_count"),
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS),
    )
    return totals.withColumn("pbar", ratio())


def phase_centre_lines(
    points: DataFrame, series_keys: Sequence[str], cutover: date
) -> DataFrame:
    """Compute the centre lines of each series for the phases "all", "pre" and "post"."""
    phases = F.explode(F.array(F.lit("all"), phase_of("snapshot_date", cutover)))
    exploded = points.withColumn("phase", phases).filter(F.col("phase").isNotNull())
    return centre_lines(exploded, [*series_keys, "phase"])


def multi_break_chart(
    points: DataFrame,
    breaks: DataFrame,
    series_keys: Sequence[str],
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute a p-chart with a new phase at the cutover and each break_date of a series' org_code.

    phase_no is one plus the number of breaks before a point. As with the cutover, a point that
    falls on a break date belongs to neither phase and is dropped.
    """
    join_key = normalize_code("org_code", spec.match)
    # The collected set is bounded by the number of distinct dates, regardless of duplicate breaks.
    breaks_by_org = breaks.groupBy(join_key.alias("break_key")).agg(
        F.collect_set("break_date").alias("own_breaks")
    )
    global_breaks = F.array(F.lit(spec.cutover))
    all_breaks = F.array_union(F.coalesce("own_breaks", global_breaks), global_breaks)
    snapshot_date = F.col("snapshot_date")
    dated_points = points.filter(snapshot_date.isNotNull()).withColumn(
        "break_key", join_key
    )
    with_phase = (
        join_splittable(dated_points, breaks_by_org, ["break_key"], "left")
        .filter(~F.array_contains(all_breaks, snapshot_date))
        .withColumn(
            "phase_no",
            1
            + F.size(
                F.filter(all_breaks, lambda break_date: break_date < snapshot_date)
            ),
        )
        .drop("break_key", "own_breaks")
    )
    return p_chart(with_phase, [*series_keys, "phase_no"], spec)


def rolling_limits_chart(
    points: DataFrame,
    series_keys: Sequence[str],
    spec: ChartSpec = DEFAULT_SPEC,
    lookback_months: int = 12,
    min_points: int = 6,
) -> DataFrame:
    """Compute a p-chart whose centre line is pooled over a trailing window of calendar months.

    The window excludes the point's own month, so later data never changes a control limit. The
    centre line is null when baseline_points is below `min_points`.
    """
    baseline_window = month_window(*series_keys).rangeBetween(-lookback_months, -1)
    count = F.count("*").over(baseline_window)
    with_pbar = points.withColumns(
        {
            "baseline_points": count,
            "pbar": F.when(count >= min_points, pooled_rate(baseline_window)),
        }
    )
    return with_limits(with_pbar, spec)
