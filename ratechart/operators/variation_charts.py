"""Control charts with limits based on observed variation, for when binomial limits are too tight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.functions.proportions import (
    binomial_sigma,
    control_limits,
    has_positive_variance,
    pooled_rate,
    z_score,
)
from ratechart.operators.series import date_window

# Standard control-chart constants for two-point moving ranges: the mean range in standard
# deviations (d2), the upper range limit factor (D4), and the individuals limit factor (E2).
D2 = 1.128
D4 = 3.267
E2 = 2.66


def with_valid_centre_line(
    points: DataFrame, series_keys: Sequence[str], baseline: Column | None = None
) -> DataFrame:
    """Add pbar, pooled over a series or its baseline points; keep series with 0 < pbar < 1."""
    centre_line = pooled_rate(Window.partitionBy(*series_keys), baseline)
    return points.withColumn("pbar", centre_line).filter(has_positive_variance("pbar"))


def moving_range(value_col: str, series_keys: Sequence[str]) -> Column:
    """Return the absolute change from the previous point in the series, or null for the first."""
    return F.abs(F.col(value_col) - F.lag(value_col).over(date_window(*series_keys)))


def overdispersed_p_chart(
    points: DataFrame, series_keys: Sequence[str], sigmas: float = 3
) -> DataFrame:
    """Build Laney's p-prime chart, adding pbar, z, sigma_z, ucl and lcl.

    sigma_z is the standard deviation of z estimated from its moving ranges. It scales the limits
    and is near 1 for binomial data. Series with fewer than two points are dropped.
    """
    return (
        with_valid_centre_line(points, series_keys)
        .withColumn("z", z_score("pbar"))
        .withColumn("_range", moving_range("z", series_keys))
        .withColumn(
            "sigma_z", F.avg("_range").over(Window.partitionBy(*series_keys)) / D2
        )
        .filter(F.col("sigma_z").isNotNull())
        .withColumns(
            control_limits("pbar", sigmas * binomial_sigma("pbar") * F.col("sigma_z"))
        )
        .drop("_range")
    )


def xmr_chart(points: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Build an individuals (XmR) chart, adding moving_range, mean_rate, mean_range, ucl and lcl.

    The chart assumes no distribution, so it also works for rates above 1. Ranges above the upper
    range limit are excluded from mean_range, so one data entry error does not widen all limits.
    """
    series_window = Window.partitionBy(*series_keys)
    is_within_limit = F.col("moving_range") <= D4 * F.col("_unscreened")
    return (
        points.withColumn("moving_range", moving_range("rate", series_keys))
        .withColumn("mean_rate", F.avg("rate").over(series_window))
        .withColumn("_unscreened", F.avg("moving_range").over(series_window))
        .withColumn(
            "mean_range",
            F.avg(F.when(is_within_limit, F.col("moving_range"))).over(series_window),
        )
        .withColumns(control_limits("mean_rate", E2 * F.col("mean_range")))
        .drop("_unscreened")
    )
