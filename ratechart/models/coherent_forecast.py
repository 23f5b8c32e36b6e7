"""Hierarchical forecasts of the numerator and denominator, reconciled across all four levels.

Each unit, board and region, and the reported national series, is first forecast independently: the
denominator with a robust linear trend, and the numerator as the denominator times the forecast
rate. These base forecasts are then adjusted as little as possible, relative to their uncertainty,
so that each parent equals the sum of its children. This is the weighted least-squares
reconciliation of Hyndman, Lee and Wang (2016). On a tree it needs no matrix operations: a bottom-up
pass combines each parent with the sum of its children, and a top-down pass distributes the
difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS
from ratechart.functions.dates import months_since
from ratechart.models.forecast import (
    project_rates,
    median_monthly_changes,
    with_recent_median,
)
from ratechart.operators.feeds import all_not_null, union_by_name
from ratechart.operators.joins import join_null_safe
from ratechart.operators.rates import (
    Level,
    figures_as_doubles,
    roll_up,
    filter_valid_points,
    with_rate,
)
from ratechart.operators.restatement import scale_by_copies, restate
from ratechart.operators.series import date_window
from ratechart.operators.spreading import spread, estimate_task_count
from ratechart.operators.trends import filter_month_ends, lag_months
from ratechart.sources.tables import materialize
from ratechart.spec import DEFAULT_SPEC, ChartSpec

# A node at depth d is identified by the first d of these columns. The national level has depth 0.
HIERARCHY_PATH = ("top_code", "mid_code", "leaf_code")
_NODE_KEY = ("level", *HIERARCHY_PATH)

# Per-observation exponential decay factors for the trend's level and slope.
_LEVEL_DECAY = 0.75
_SLOPE_DECAY = 0.9

# Bounds on a base forecast's relative error. Reconciliation adjusts a forecast by at most half its
# error per ancestor level, so the upper bound keeps every value non-negative.
_RELATIVE_ERRORS = (1e-4, 0.5)


def coherent_forecast(
    reports: DataFrame,
    lookup: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    train_end: date | None = None,
    months: int = 6,
) -> DataFrame:
    """Forecast base and reconciled measures, and the rate, per organisation and future month end.

    The full history is used, with older observations weighted less. Every organisation with any
    history is forecast, however long ago it last reported. That gap is returned as months_silent
    and increases the forecast variance.

    Args:
        train_end: Last date of the training period. Defaults to the latest month end on which at
            least half the median number of series have an observation.
    """
    labels = [spec.total_level, spec.region_level, spec.board_level, spec.unit_level]
    history = materialize(_build_history(reports, lookup, spec, labels))
    origin = train_end or _last_full_month(history) or spec.cutover
    base = materialize(
        _base_forecasts(history, origin, months, estimate_task_count(reports))
    )

    reconciled = reconcile(base, labels)
    measure_aggs = [
        F.max(F.when(F.col("figure") == name, F.col(column))).alias(f"{prefix}{name}")
        for prefix, column in (("base_", "base"), ("", "value"))
        for name in MEASURE_COLUMNS
    ]
    month_end = F.last_day(F.add_months(F.lit(origin), "ahead")).alias("snapshot_date")
    staleness = F.max("months_silent").alias("months_silent")
    return with_rate(
        reconciled.groupBy("level", *HIERARCHY_PATH, month_end).agg(
            staleness, *measure_aggs
        )
    )


def reconcile(base: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add a value column with the coherent forecasts closest to the base forecasts.

    A parent with no base forecast gets the sum of its children. A parent with no children is
    dropped.

    Args:
        base: Columns level, those in HIERARCHY_PATH, figure, ahead, base and variance.
        labels: Level labels, ordered from root to leaf.
    """
    level_dfs = [
        base.filter(F.col("level") == labels[-1]).withColumns(
            {"estimate": F.col("base"), "estimate_variance": F.col("variance")}
        )
    ]
    for depth in reversed(range(len(labels) - 1)):
        parents = _combine_bottom_up(
            base.filter(F.col("level") == labels[depth]), level_dfs[0], depth
        )
        level_dfs.insert(
            0, materialize(parents.withColumn("level", F.lit(labels[depth])))
        )

    reconciled_dfs = [level_dfs[0].withColumn("value", F.col("estimate"))]
    for depth, children in enumerate(level_dfs[1:]):
        reconciled_dfs.append(_distribute_top_down(reconciled_dfs[-1], children, depth))
    return union_by_name(*(df.select(*base.columns, "value") for df in reconciled_dfs))


def _parent_join_keys(depth: int) -> list[str]:
    """Return the keys that join a parent at this depth to its children."""
    return [*HIERARCHY_PATH[:depth], "figure", "ahead"]


def _combine_bottom_up(
    parents: DataFrame, children: DataFrame, depth: int
) -> DataFrame:
    """Estimate each parent from its base forecast and the sum of its children's estimates."""
    child_totals = children.groupBy(*_parent_join_keys(depth)).agg(
        F.sum("estimate").alias("child_sum"),
        F.sum("estimate_variance").alias("child_variance"),
    )
    child_sum = F.col("child_sum")
    child_variance = F.col("child_variance")
    # A parent's history omits units that missed a month, and the national series is reported
    # separately. Treat the difference from the child sum as bias and add its square to the variance.
    bias = F.zeroifnull(F.col("base") - child_sum)
    weight = F.zeroifnull(
        F.try_divide(child_variance, child_variance + F.col("variance") + bias**2)
    )
    return join_null_safe(
        child_totals, parents, _parent_join_keys(depth), "left"
    ).withColumns(
        {
            "estimate": child_sum + weight * bias,
            "estimate_variance": (1 - weight) * child_variance,
        }
    )


def _distribute_top_down(
    parents: DataFrame, children: DataFrame, depth: int
) -> DataFrame:
    """Add each child's value by allocating its parent's residual in proportion to variance."""
    adjustment = F.zeroifnull(
        F.try_divide(F.col("value") - F.col("child_sum"), "child_variance")
    )
    adjustments = parents.select(*_parent_join_keys(depth), adjustment.alias("pull"))
    value = F.col("estimate") + F.col("estimate_variance") * F.col("pull")
    return join_null_safe(children, adjustments, _parent_join_keys(depth)).withColumn(
        "value", value
    )


def _build_history(
    reports: DataFrame, lookup: DataFrame, spec: ChartSpec, labels: Sequence[str]
) -> DataFrame:
    levels = [Level(labels[0], {}, F.col("org_type") == spec.total_type)] + [
        Level(
            label,
            {name: name for name in HIERARCHY_PATH[:depth]},
            all_not_null("leaf_code"),
        )
        for depth, label in enumerate(labels[1:], start=1)
    ]
    restated = scale_by_copies(
        restate(filter_valid_points(filter_month_ends(reports)), lookup, spec)
    )
    return figures_as_doubles(roll_up(restated, levels))


def _last_full_month(history: DataFrame) -> date | None:
    """Return the latest date with at least half the median row count.

    The threshold keeps an isolated future-dated row from shifting the result.
    """
    # Collects only one row per month end.
    counts = dict(history.groupBy("snapshot_date").count().collect())
    median_count = median(counts.values()) if counts else 0
    return max(
        (day for day, count in counts.items() if 2 * count >= median_count),
        default=None,
    )


def _base_forecasts(
    history: DataFrame, origin: date, months: int, num_tasks: int
) -> DataFrame:
    """Compute the unreconciled forecast (base) and its variance for each node and measure."""
    train_df = with_rate(history.filter(F.col("snapshot_date") <= F.lit(origin)))
    # Each median adds another sort within every partition, so keep the partitions small.
    train_df = spread(
        train_df.withColumn("month", months_since("snapshot_date", origin)),
        num_tasks,
        *_NODE_KEY,
    )
    rates = project_rates(
        train_df, _NODE_KEY, median_monthly_changes(train_df, _NODE_KEY), months
    )

    horizon, zero = F.col("ahead"), F.lit(0.0)
    denominator = F.greatest(F.col("start") + F.col("slope") * horizon, zero)
    denominator_error = F.try_divide("size_noise", denominator)
    rate_error = F.try_divide("noise", F.abs("forecast"))

    def build_measure(name: str, base: Column, relative_error: Column) -> Column:
        min_error, max_error = map(F.lit, _RELATIVE_ERRORS)
        error = relative_error * F.sqrt(horizon + F.col("months_silent"))
        variance = (base * F.least(F.greatest(error, min_error), max_error)) ** 2
        return F.struct(
            F.lit(name).alias("figure"), base.alias("base"), variance.alias("variance")
        )

    measures = F.array(
        build_measure("denominator", denominator, denominator_error),
        build_measure(
            "numerator",
            denominator * F.greatest("forecast", zero),
            F.hypot(denominator_error, rate_error),
        ),
    )
    nodes = join_null_safe(rates, _fit_denominator_trends(train_df), _NODE_KEY)
    return nodes.select(*_NODE_KEY, horizon, "months_silent", F.inline(measures))


def _fit_denominator_trends(train_df: DataFrame) -> DataFrame:
    """Fit a robust linear trend to each node's denominator using weighted medians."""
    window = date_window(*_NODE_KEY)
    month = F.col("month")
    denominator = F.col("denominator")
    slope = F.col("slope")
    points = train_df.withColumns(
        {
            "age": F.count("*").over(Window.partitionBy(*_NODE_KEY))
            - F.row_number().over(window),
            "step": (denominator - F.lag(denominator).over(window))
            / (month - F.lag(month).over(window)),
            "on_year": (denominator - lag_months("denominator", _NODE_KEY, 12)) / 12,
        }
    )
    median_specs = {
        "slope": (F.coalesce("on_year", "step"), _SLOPE_DECAY),
        "start": (denominator - F.zeroifnull(slope) * month, _LEVEL_DECAY),
        "size_noise": (F.abs(F.col("step") - slope), _SLOPE_DECAY),
    }
    for name, (value, decay) in median_specs.items():
        points = with_recent_median(points, _NODE_KEY, name, value, decay)
    return points.groupBy(*_NODE_KEY).agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in median_specs),
        (-F.max(month)).alias("months_silent"),
    )
