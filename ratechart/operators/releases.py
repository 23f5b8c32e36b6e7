"""Reconstruct each point as of the first monthly release that included it.

Releases are not rebuilt individually. Each report is reduced to the increments in its measures
between releases, the increments are summed per series, and running totals then give every point and
centre line as of every release. The feeds are read once, regardless of the number of releases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, REPORT_KEY, SERIES_KEY, SERIES_SORT_KEY
from ratechart.functions.dates import OPEN_END_DAY
from ratechart.functions.proportions import pooled_rate, compare_to_bounds
from ratechart.operators.feeds import all_not_null, filter_by_org_type, pivot_measures
from ratechart.operators.p_charts import assign_phases, with_limits
from ratechart.operators.rates import with_rate
from ratechart.operators.running_sums import series_links, sum_per_series
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def replay_signals(
    feed: DataFrame, lookup: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each point's rate, pbar and signal, both now and as of its first release with a rate.

    A release occurs at the start of each month and covers the rows loaded before then. Rows with a
    null loaded_at belong to no release and affect only the current values. signal is 1 above the
    control limits, -1 below them, 0 within them, and null if the rate or limits are missing.
    """
    release = F.add_months(F.trunc(F.col("loaded_at").cast("date"), "month"), 1)
    phased = assign_phases(filter_by_org_type(feed, *spec.charted_types), spec.cutover)
    reports = pivot_measures(
        phased.withColumn("release", release), spec.measures, [*REPORT_KEY, "release"]
    )
    keys = ["snapshot_date", "release"]
    increments = sum_per_series(
        _to_release_increments(reports),
        series_links(lookup, spec),
        spec,
        keys,
        MEASURE_COLUMNS,
    )

    # The default range frame includes all rows of the current release. Null releases sort last.
    phase_keys = [*SERIES_SORT_KEY, "phase"]
    order = F.asc_nulls_last("release")
    phase_window = Window.partitionBy(*phase_keys)
    point_window = Window.partitionBy(*phase_keys, "snapshot_date")
    point_history = with_rate(
        assign_phases(increments, spec.cutover)
        .withColumns(
            {
                "pbar": pooled_rate(phase_window),
                "pbar_then": pooled_rate(phase_window.orderBy(order)),
            }
        )
        .withColumns(
            {
                name: F.sum(name).over(point_window.orderBy(order))
                for name in MEASURE_COLUMNS
            }
        )
    )
    release_with_rate = F.when(all_not_null("rate"), F.col("release"))
    release_day = F.coalesce(F.unix_date("release"), F.lit(OPEN_END_DAY))
    first_cols = _signal_columns("_then").items()
    current_cols = _signal_columns("").items()
    return (
        with_limits(with_limits(point_history, spec), spec, suffix="_then")
        .groupBy(*SERIES_KEY, "phase", "snapshot_date")
        .agg(
            F.min(release_with_rate).alias("first_release"),
            *(
                F.min_by(value, release_with_rate).alias(f"first_{name}")
                for name, value in first_cols
            ),
            *(F.max_by(value, release_day).alias(name) for name, value in current_cols),
        )
        .drop("phase")
    )


def _signal_columns(suffix: str) -> dict[str, Column]:
    """Build rate, pbar and signal expressions using the centre line and limits with this suffix."""
    upper, lower = f"ucl{suffix}", f"lcl{suffix}"
    signal = F.when(
        all_not_null("rate", upper), compare_to_bounds("rate", lower, upper)
    )
    return {"rate": F.col("rate"), "pbar": F.col(f"pbar{suffix}"), "signal": signal}


def _to_release_increments(reports: DataFrame) -> DataFrame:
    """Replace each measure with the increase in its running maximum since the previous release."""
    prior_releases = (
        Window.partitionBy("org_code", "snapshot_date", "org_type")
        .orderBy(F.asc_nulls_last("release"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    increments = {}
    for name in MEASURE_COLUMNS:
        prior_max = F.max(name).over(prior_releases)
        increments[name] = F.greatest(name, prior_max) - F.zeroifnull(prior_max)
    return reports.withColumns(increments)
