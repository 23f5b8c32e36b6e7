"""Forecast rates as a trend shared by all series plus a per-series offset.

The shared trend is the cumulative sum of median monthly changes, extrapolated from the last year's
changes. Each offset is an exponentially weighted mean over the whole series, excluding outliers
from data entry errors. Prediction intervals are distribution-free: the method is backtested on the
last months of the training data, and its errors, scaled by each series' noise, set their width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from statistics import NormalDist, fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.functions.dates import is_month_end, months_since
from ratechart.operators.ordering import percentiles
from ratechart.operators.series import date_window
from ratechart.sources.tables import materialize

# Per-observation exponential decay factors. In the median, the latest three outweigh all the rest.
_OFFSET_DECAY = 0.5
_MEDIAN_DECAY = 0.75
_NOISE_DECAY = 0.95
_MIN_NOISE = 1e-4

# Observations further than this multiple of the noise from the series median are outliers.
_OUTLIER_NOISE_MULTIPLIER = 4

# Fraction of the last year's trend expected to persist. The seasonal pattern is not damped.
_TREND_DAMPING = 0.5

_MIN_BACKTEST_POINTS = 6


def forecast_rates(
    points: DataFrame,
    series_keys: Sequence[str],
    train_end: date,
    months: int = 6,
    min_points: int = 24,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast each series for the month ends after `train_end`, using data up to that date.

    The result includes forecast, forecast_low, forecast_high and, where available, actual_rate.
    """
    month = months_since("snapshot_date", train_end).alias("month")
    points = materialize(points.select(*series_keys, "snapshot_date", "rate", month))
    is_train = F.col("snapshot_date") <= F.lit(train_end)
    history = points.filter(is_train)
    actuals = points.filter(is_month_end("snapshot_date")).withColumnRenamed(
        "rate", "actual_rate"
    )
    changes = median_monthly_changes(history, series_keys)

    backtest = project_rates(
        history, series_keys, changes, months, -months, _MIN_BACKTEST_POINTS
    )
    backtest = backtest.join(actuals.filter(is_train), [*series_keys, "month"])
    low, high = _interval_widths(backtest, months, coverage)

    forecast = F.col("forecast")
    noise = F.col("noise")
    return (
        project_rates(history, series_keys, changes, months, min_points=min_points)
        .join(actuals.filter(~is_train), [*series_keys, "month"], "left")
        .select(
            *series_keys,
            F.last_day(F.add_months(F.lit(train_end), "month")).alias("snapshot_date"),
            forecast,
            (forecast + low * noise).alias("forecast_low"),
            (forecast + high * noise).alias("forecast_high"),
            "actual_rate",
        )
    )


def median_monthly_changes(
    history: DataFrame, series_keys: Sequence[str]
) -> dict[int, float]:
    """Return the median month-over-month rate change across all series, keyed by month.

    Args:
        history: Observations with a month column holding a calendar month index.
    """
    window = date_window(*series_keys)
    is_consecutive = F.col("month") - F.lag("month").over(window) == 1
    change = F.when(is_consecutive, F.col("rate") - F.lag("rate").over(window))
    changes = history.select("month", change.alias("change"))
    return dict(percentiles(changes, ["month"], "change", {"median": 0.5}).collect())


def project_rates(
    history: DataFrame,
    series_keys: Sequence[str],
    changes: Mapping[int, float],
    months: int,
    origin: int = 0,
    min_points: int = 1,
) -> DataFrame:
    """Return each series' forecast and noise for horizons 1 to `months` from the origin.

    Args:
        history: Observations with a month column. Rows after the origin month are ignored.
        changes: Output of `median_monthly_changes`.
    """
    newest_first = Window.partitionBy(*series_keys).orderBy(F.desc("snapshot_date"))
    offset = F.col("offset")
    noise = F.greatest("usual_step", F.lit(_MIN_NOISE))
    offsets = (
        history.filter(F.col("month") <= origin)
        .withColumn("offset", F.col("rate") + _shared_change_to_origin(changes, origin))
        .withColumn("age", F.row_number().over(newest_first))
    )
    abs_change = F.abs(offset - F.lead(offset).over(newest_first))
    offsets = with_recent_median(
        offsets, series_keys, "usual_step", abs_change, _NOISE_DECAY
    )
    offsets = with_recent_median(offsets, series_keys, "middle", offset, _MEDIAN_DECAY)
    is_inlier = F.abs(offset - F.col("middle")) <= _OUTLIER_NOISE_MULTIPLIER * noise
    weight = F.when(is_inlier, F.pow(F.lit(_OFFSET_DECAY), "age"))
    weighted_mean = F.try_divide(F.sum(weight * offset), F.sum(weight))
    fitted = (
        offsets.groupBy(*series_keys)
        .agg(
            F.coalesce(weighted_mean, F.max("middle")).alias("offset"),
            F.max(noise).alias("noise"),
            F.count("*").alias("points"),
        )
        .filter(F.col("points") >= min_points)
    )
    horizon = F.col("ahead")
    shared_trend = F.element_at(
        F.lit(_forecast_shared_trend(changes, origin, months)), horizon
    )
    return fitted.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))
    ).select(
        *series_keys,
        horizon,
        (origin + horizon).alias("month"),
        (offset + shared_trend).alias("forecast"),
        "noise",
    )


def with_recent_median(
    points: DataFrame,
    series_keys: Sequence[str],
    name: str,
    value: Column,
    decay: float,
) -> DataFrame:
    """Add column `name` with the per-series median of `value`, weighted by `decay ** age`."""
    window = Window.partitionBy(*series_keys)
    weight = F.when(F.col(name).isNotNull(), F.pow(F.lit(decay), "age"))
    in_upper_half = 2 * F.sum(weight).over(window.orderBy(name)) >= F.sum(weight).over(
        window
    )
    upper_half = points.withColumn(name, value).withColumn(
        name, F.when(in_upper_half, F.col(name))
    )
    return upper_half.withColumn(name, F.min(name).over(window))


def _shared_change_to_origin(changes: Mapping[int, float], origin: int) -> Column:
    """Return the cumulative change in the shared trend from each row's month to the origin."""
    months_desc = range(origin, min(changes, default=origin) - 1, -1)
    cumulative = list(
        accumulate((changes.get(month, 0.0) for month in months_desc), initial=0.0)
    )
    return F.get(
        F.lit(cumulative), F.least(origin - F.col("month"), F.lit(len(cumulative) - 1))
    )


def _forecast_shared_trend(
    changes: Mapping[int, float], origin: int, months: int
) -> list[float]:
    """Forecast the cumulative change in the shared trend for each month after the origin."""
    last_year = [changes.get(month, 0.0) for month in range(origin - 11, origin + 1)]
    damping_adjustment = (1 - _TREND_DAMPING) * fmean(last_year)
    return list(
        accumulate(
            last_year[month % 12] - damping_adjustment for month in range(months)
        )
    )


def _interval_widths(
    backtest: DataFrame, months: int, coverage: float
) -> tuple[Column, Column]:
    """Return the lower and upper prediction interval offsets by horizon, as multiples of noise."""
    tail = (1 - coverage) / 2
    error = (F.col("actual_rate") - F.col("forecast")) / F.col("noise")
    errors = materialize(backtest.select("ahead", error.alias("error")))
    quantiles = percentiles(
        errors, ["ahead"], "error", {"low": tail, "high": 1 - tail}
    ).collect()

    # Without backtest data, assume normal errors. Noise then approximates their standard deviation.
    z_score = NormalDist().inv_cdf(1 - tail)
    lows = [-z_score] * months
    highs = [z_score] * months
    for horizon, low, high in quantiles:
        lows[horizon - 1], highs[horizon - 1] = min(low, 0.0), max(high, 0.0)
    return F.element_at(F.lit(lows), F.col("ahead")), F.element_at(
        F.lit(highs), F.col("ahead")
    )
