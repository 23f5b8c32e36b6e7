"""Derive special-cause signals, signal episodes and the latest status from a control chart."""

from __future__ import annotations

from collections.abc import Sequence
from typing import SupportsFloat

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratechart.functions.proportions import limit_direction, compare_to_bounds
from ratechart.operators.feeds import all_not_null
from ratechart.operators.series import date_window, with_run_number
from ratechart.sources.tables import materialize


def filter_evaluable_points(chart: DataFrame) -> DataFrame:
    """Keep the points that have both a rate and control limits."""
    return chart.filter(all_not_null("rate", "ucl"))


def special_cause_signals(
    chart: DataFrame, series_keys: Sequence[str], run_length: int = 7
) -> DataFrame:
    """Add a flag per rule: 1 for an upward signal, -1 for a downward signal, and 0 otherwise.

    A flag marks the point that completes a pattern; earlier points are not flagged retroactively.

    - outside: the rate is outside the control limits.
    - shift: `run_length` consecutive points lie on one side of the centre line.
    - trend: `run_length` consecutive points are strictly increasing or strictly decreasing.
    - two_of_three: this point and one of the previous two are in the outer third, on the same side.

    Args:
        series_keys: Include the phase to stop patterns from spanning a change of centre line.
    """
    window = date_window(*series_keys)
    previous_rate = F.lag("rate").over(window)
    inner_width = 2 * (F.col("ucl") - F.col("pbar")) / 3
    states = {
        "_side": compare_to_bounds("rate", "pbar", "pbar"),
        "_step": compare_to_bounds("rate", previous_rate, previous_rate),
        "_zone": compare_to_bounds(
            "rate", F.col("pbar") - inner_width, F.col("pbar") + inner_width
        ),
    }
    zone = F.col("_zone")
    zone_repeats = (zone == F.lag(zone, 1).over(window)) | (
        zone == F.lag(zone, 2).over(window)
    )
    flags = {
        "outside": compare_to_bounds("rate", "lcl", "ucl"),
        "shift": _sustained_state("_side", window, run_length),
        "trend": _sustained_state("_step", window, run_length - 1),
        "two_of_three": F.when(zone_repeats, zone).otherwise(0),
    }
    return (
        filter_evaluable_points(chart)
        .withColumns(states)
        .withColumns(flags)
        .drop(*states)
    )


def signal_episodes(chart: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return each run of consecutive points beyond the same limit, with its most extreme rate.

    An episode is ongoing if it includes the last point of its series.
    """
    snapshot_date = F.col("snapshot_date")
    flagged = chart.withColumns(
        {
            "direction": limit_direction(),
            "_is_last": snapshot_date
            == F.max(snapshot_date).over(Window.partitionBy(*series_keys)),
        }
    )
    extreme_rate = F.when(F.col("direction") == "high", F.max("rate")).otherwise(
        F.min("rate")
    )
    return (
        with_run_number(flagged, series_keys, F.col("direction"))
        .filter(F.col("direction").isNotNull())
        .groupBy(*series_keys, "run_no", "direction")
        .agg(
            F.min(snapshot_date).alias("start_date"),
            F.max(snapshot_date).alias("end_date"),
            F.count("*").alias("point_count"),
            extreme_rate.alias("extreme_rate"),
            F.bool_or("_is_last").alias("ongoing"),
        )
        .drop("run_no")
    )


def latest_status(
    chart: DataFrame, series_keys: Sequence[str], target: SupportsFloat
) -> DataFrame:
    """Return the latest evaluable point of each series, with status columns.

    - variation: "high" or "low" outside the control limits, otherwise "common".
    - assurance: "pass" if both limits are above the target, "fail" if below, otherwise "uncertain".
    - last_signal_date: the last date on which the series was outside its limits.
    - out_of_date: whether any other series has a later point.
    """
    snapshot_date = F.col("snapshot_date")
    latest = materialize(
        filter_evaluable_points(chart)
        .groupBy(*series_keys)
        .agg(
            F.max(snapshot_date).alias("snapshot_date"),
            *(
                F.max_by(name, snapshot_date).alias(name)
                for name in ("rate", "pbar", "ucl", "lcl")
            ),
            F.max(F.when(limit_direction().isNotNull(), snapshot_date)).alias(
                "last_signal_date"
            ),
        )
    )
    target_side = compare_to_bounds(F.lit(float(target)), "lcl", "ucl")
    assurance = F.when(target_side == -1, "pass").when(target_side == 1, "fail")
    return latest.select(
        *latest.columns[:-1],
        F.coalesce(limit_direction(), F.lit("common")).alias("variation"),
        assurance.otherwise("uncertain").alias("assurance"),
        "last_signal_date",
        (snapshot_date < latest.select(F.max(snapshot_date)).scalar()).alias(
            "out_of_date"
        ),
    )


def _sustained_state(state_col: str, window: WindowSpec, run_length: int) -> Column:
    """Return 1 or -1 if the last `run_length` points all have that state, and 0 otherwise."""
    rolling_sum = F.sum(state_col).over(window.rowsBetween(1 - run_length, 0))
    return (rolling_sum / run_length).cast("int")
