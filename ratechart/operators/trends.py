"""Time series analysis: period changes, fiscal periods, seasonality, gaps and cutover impact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS
from ratechart.functions import dates
from ratechart.functions.proportions import (
    RATE_TOLERANCE,
    as_double,
    has_positive_variance,
    pooled_rate,
    total,
)
from ratechart.operators.feeds import all_not_null
from ratechart.operators.rates import figures_as_doubles, filter_valid_points, with_rate
from ratechart.operators.series import date_window, month_window


def filter_month_ends(points: DataFrame) -> DataFrame:
    """Filter to month-end points, leaving at most one per series and month."""
    return points.filter(dates.is_month_end("snapshot_date"))


def lag_months(value_col: str, series_keys: Sequence[str], months: int) -> Column:
    """Return the value exactly `months` calendar months earlier, or null if that month is missing."""
    return F.max(value_col).over(
        month_window(*series_keys).rangeBetween(-months, -months)
    )


def period_changes(points: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return month-end rates with monthly and yearly changes and the rolling 12-month rate."""
    rolling_window = month_window(*series_keys).rangeBetween(-11, 0)
    return filter_month_ends(points).select(
        *series_keys,
        "snapshot_date",
        "rate",
        (F.col("rate") - lag_months("rate", series_keys, 1)).alias("month_change"),
        (F.col("rate") - lag_months("rate", series_keys, 12)).alias("year_change"),
        F.count("*").over(rolling_window).alias("rolling_points"),
        pooled_rate(rolling_window).alias("rolling_rate"),
    )


def fiscal_period_rates(
    points: DataFrame, series_keys: Sequence[str], first_month: int = 4
) -> DataFrame:
    """Compute pooled rates and closing values per fiscal quarter ("Q1" to "Q4") and year ("FY").

    The measures are point-in-time snapshots, so a period reports its last values, not their sum.
    """
    snapshot_date = F.col("snapshot_date")
    periods = F.array(dates.fiscal_quarter(snapshot_date, first_month), F.lit("FY"))
    closing_cols = (*MEASURE_COLUMNS, "rate")
    return (
        filter_valid_points(points.filter(snapshot_date.isNotNull()))
        .withColumn("fiscal_year", dates.fiscal_year(snapshot_date, first_month))
        .withColumn("fiscal_period", F.explode(periods))
        .groupBy(*series_keys, "fiscal_year", "fiscal_period")
        .agg(
            F.count("*").alias("point_count"),
            pooled_rate().alias("pooled_rate"),
            F.max(snapshot_date).alias("closing_date"),
            *(
                F.max_by(as_double(name), snapshot_date).alias(f"closing_{name}")
                for name in closing_cols
            ),
        )
    )


def fill_monthly_gaps(points: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return one row per month end from each series' first point to its last.

    Missing months are flagged as imputed, with both measures filled by linear interpolation.
    """
    ordered_window = date_window(*series_keys)
    month = dates.month_index("snapshot_date")
    step, span = F.col("_step"), F.col("_span")
    intervals = figures_as_doubles(filter_month_ends(points)).withColumns(
        {
            "_span": F.coalesce(F.lead(month).over(ordered_window) - month, F.lit(1)),
            **{
                f"_next_{name}": F.coalesce(F.lead(name).over(ordered_window), name)
                for name in MEASURE_COLUMNS
            },
        }
    )

    def interpolate(name: str) -> Column:
        return (
            F.col(name) + (F.col(f"_next_{name}") - F.col(name)) * step / span
        ).alias(name)

    filled = intervals.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        *series_keys,
        F.last_day(F.add_months("snapshot_date", step)).alias("snapshot_date"),
        *map(interpolate, MEASURE_COLUMNS),
        step,
    )
    return with_rate(filled).withColumn("imputed", step > 0).drop("_step")


def seasonal_adjustment(points: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Split month-end rates into trend and seasonal using classical additive decomposition.

    trend is the centred 12-month moving average and requires all 13 months in its window. seasonal
    is the mean detrended rate for the calendar month, centred to sum to zero over the year, and
    requires a detrended rate for all 12 calendar months.
    """
    outer_window = month_window(*series_keys).rangeBetween(-6, 6)
    inner_window = month_window(*series_keys).rangeBetween(-5, 5)
    centred_average = (
        F.sum("rate").over(outer_window) + F.sum("rate").over(inner_window)
    ) / 24

    calendar_month_window = Window.partitionBy(*series_keys, F.month("snapshot_date"))
    series_window = Window.partitionBy(*series_keys)
    deduplicated_effect = F.when(F.col("_is_first"), F.col("_effect"))
    seasonal = F.when(
        F.count(deduplicated_effect).over(series_window) == 12,
        F.col("_effect") - F.avg(deduplicated_effect).over(series_window),
    )
    return (
        filter_month_ends(points)
        .withColumn(
            "trend", F.when(F.count("*").over(outer_window) == 13, centred_average)
        )
        .withColumns(
            {
                "_effect": F.avg(F.col("rate") - F.col("trend")).over(
                    calendar_month_window
                ),
                "_is_first": F.col("snapshot_date")
                == F.min("snapshot_date").over(calendar_month_window),
            }
        )
        .select(
            *series_keys, "snapshot_date", "rate", "trend", seasonal.alias("seasonal")
        )
        .withColumn("adjusted_rate", F.col("rate") - F.col("seasonal"))
    )


def cutover_impact(
    points: DataFrame, series_keys: Sequence[str], cutover: date
) -> DataFrame:
    """Compute the rate change, trough and recovery per series with pre- and post-cutover points.

    z is the two-sample test statistic for post_rate against pre_rate. recovery_date is the first
    date on or after the trough when the rate is at least pre_rate.
    """
    snapshot_date = F.col("snapshot_date")
    rate = F.col("rate")
    is_pre = dates.is_before(snapshot_date, cutover)
    is_post = dates.is_after(snapshot_date, cutover)
    series_window = Window.partitionBy(*series_keys)
    pre_size, post_size = (
        as_double(total("denominator", series_window, condition))
        for condition in (is_pre, is_post)
    )
    cutover_stats = {
        "pre_rate": pooled_rate(series_window, is_pre),
        "post_rate": pooled_rate(series_window, is_post),
        "trough_rate": F.min(F.when(is_post, rate)).over(series_window),
        "_pooled": pooled_rate(series_window),
        "_spread": 1 / pre_size + 1 / post_size,
    }
    pooled = F.col("_pooled")
    z = (F.col("post_rate") - F.col("pre_rate")) / F.sqrt(
        pooled * (1 - pooled) * F.col("_spread")
    )
    is_trough = rate - F.col("trough_rate") <= RATE_TOLERANCE
    is_recovered = (snapshot_date >= F.col("trough_date")) & (
        F.col("pre_rate") - rate <= RATE_TOLERANCE
    )
    return (
        points.filter(is_pre | is_post)
        .withColumns(cutover_stats)
        .filter(is_post & F.col("pre_rate").isNotNull())
        .withColumn("z", F.when(has_positive_variance(pooled), z))
        .withColumn(
            "trough_date", F.min(F.when(is_trough, snapshot_date)).over(series_window)
        )
        .groupBy(
            *series_keys, "pre_rate", "post_rate", "z", "trough_rate", "trough_date"
        )
        .agg(F.min(F.when(is_recovered, snapshot_date)).alias("recovery_date"))
    )


def interrupted_trend(
    points: DataFrame, series_keys: Sequence[str], cutover: date, min_points: int = 6
) -> DataFrame:
    """Fit a segmented regression of month-end rates on months since the cutover.

    intercept and slope describe the fit before the cutover month; level_change and slope_change
    give the differences from that month on. With both changes unconstrained, least squares reduces
    to two independent denominator-weighted linear fits, which can be computed from sums alone.
    """
    t = F.col("_month")
    is_pre, is_post = t < 0, t >= 0
    intercept, slope = _weighted_linear_fit(t, is_pre)
    post_intercept, post_slope = _weighted_linear_fit(t, is_post)
    return (
        figures_as_doubles(filter_month_ends(points))
        .withColumn("_month", dates.months_since("snapshot_date", cutover))
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("point_count"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            (post_intercept - intercept).alias("level_change"),
            (post_slope - slope).alias("slope_change"),
            F.least(F.count_if(is_pre), F.count_if(is_post)).alias("_fewest"),
        )
        .filter(F.col("_fewest") >= min_points)
        .drop("_fewest")
    )


def change_decomposition(
    points: DataFrame, parent_col: str, member_col: str
) -> DataFrame:
    """Apply Kitagawa's decomposition to each parent's year-on-year rate change.

    rate_effect comes from changes in member rates, and mix_effect from changes in their shares of
    the denominator. Only members with a month-end point in both years are included. A share is the
    member's denominator divided by the parent's; dividing after aggregation avoids a join.
    """
    series_keys = [member_col, parent_col]
    paired = (
        figures_as_doubles(filter_month_ends(points))
        .withColumn("_earlier_size", lag_months("denominator", series_keys, 12))
        .withColumn("_earlier_rate", lag_months("rate", series_keys, 12))
        .filter(all_not_null("_earlier_rate"))
    )
    size, rate = F.col("denominator"), F.col("rate")
    earlier_size = F.col("_earlier_size")
    earlier_rate = F.col("_earlier_rate")
    change = rate - earlier_rate
    midpoint = (rate + earlier_rate) / 2
    return paired.groupBy(parent_col, "snapshot_date").agg(
        F.count("*").alias("unit_count"),
        _weighted_mean(earlier_rate, earlier_size).alias("earlier_rate"),
        _weighted_mean(rate, size).alias("rate"),
        (
            (_weighted_mean(change, earlier_size) + _weighted_mean(change, size)) / 2
        ).alias("rate_effect"),
        (_weighted_mean(midpoint, size) - _weighted_mean(midpoint, earlier_size)).alias(
            "mix_effect"
        ),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(weight * value), F.sum(weight))


def _weighted_linear_fit(month: Column, condition: Column) -> tuple[Column, Column]:
    """Return intercept and slope aggregates for rate on month, over rows matching `condition`."""
    t = as_double(month)
    rate = F.col("rate")
    weight = F.when(condition, F.col("denominator"))
    mean_t = _weighted_mean(t, weight)
    mean_rate = _weighted_mean(rate, weight)
    slope = F.try_divide(
        _weighted_mean(t * rate, weight) - mean_t * mean_rate,
        _weighted_mean(t * t, weight) - mean_t * mean_t,
    )
    return mean_rate - slope * mean_t, slope
