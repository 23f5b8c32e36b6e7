"""Build the dashboard table and define the published column order for it and its stages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import (
    FEED_COLUMNS,
    MEASURE_COLUMNS,
    REPORT_KEY,
    SERIES_KEY,
    SERIES_SORT_KEY,
)
from ratechart.functions.dates import timestamp_ntz_literal
from ratechart.functions.proportions import pooled_rate, ratio, total
from ratechart.operators.feeds import (
    charted_reports,
    largest_value,
    filter_by_org_type,
    union_by_name,
)
from ratechart.operators.p_charts import assign_phases, p_chart, phased_p_chart
from ratechart.operators.rates import (
    figures_as_doubles,
    filter_identified_series,
    multilevel_rates,
)
from ratechart.operators.restatement import unit_lookup
from ratechart.spec import DEFAULT_SPEC, ChartSpec

POINT_COLUMNS = ("snapshot_date", *MEASURE_COLUMNS, "rate")
PHASE_LINES = ("pbar", "ucl", "lcl")
OVERALL_LINES = ("pbar2", "ucl2", "lcl2")

RATES_COLUMNS = (
    *POINT_COLUMNS,
    "level",
    "org_code",
    "org_name",
    "mid_name",
    "top_name",
)
OVERALL_CHART_COLUMNS = (*SERIES_KEY, *OVERALL_LINES, *POINT_COLUMNS)
DASHBOARD_COLUMNS = (*SERIES_KEY, *PHASE_LINES, *POINT_COLUMNS, *OVERALL_LINES)


def build_dashboard(
    feeds: Sequence[DataFrame],
    crosswalk: DataFrame,
    hierarchy: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the dashboard table from any number of feeds, with one row per series and date.

    Each feed is scanned once. Rows are shuffled by report, by code, by point and by series. Only
    the first shuffle handles feed rows, and they are partially aggregated on the map side.
    """
    feed = union_by_name(*(df.select(*FEED_COLUMNS) for df in feeds))
    lookup = unit_lookup(crosswalk, hierarchy, spec)
    return chart_rates(
        multilevel_rates(charted_reports(feed, spec), lookup, spec), spec
    )


def chart_rates(
    rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Build the dashboard table from the output of `rates.multilevel_rates`.

    Args:
        partitioned_by: Columns the input is already partitioned by, with each series contained in
            a single partition. Passing them avoids a shuffle.
    """
    chart = phased_p_chart(
        filter_identified_series(rates), [*SERIES_SORT_KEY, *partitioned_by], spec
    )
    return figures_as_doubles(chart).select(*DASHBOARD_COLUMNS)


def overall_chart(rates: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Build the dashboard's full-history p-chart, which includes undated and cutover points."""
    chart = p_chart(filter_identified_series(rates), SERIES_SORT_KEY, spec, suffix="2")
    return figures_as_doubles(chart).select(*OVERALL_CHART_COLUMNS)


def release_diff(
    feed: DataFrame,
    lookup: DataFrame,
    released_at: datetime,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare each dashboard point with the release built from rows loaded before `released_at`.

    status is "added", "revised" or "same". The old release uses a subset of the rows, so both
    versions are computed in a single pass as separate columns, which avoids joining them.
    """
    in_release = F.col("loaded_at") < timestamp_ntz_literal(released_at)
    aggregates = {
        **{name: largest_value(measure) for name, measure in spec.measures.items()},
        **{
            f"old_{name}": largest_value(measure, in_release)
            for name, measure in spec.measures.items()
        },
        "old_reports": F.max(F.when(in_release, 1)),
    }
    reports = (
        filter_by_org_type(feed, *spec.charted_types)
        .groupBy(*REPORT_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    points = filter_identified_series(
        multilevel_rates(reports, lookup, spec, list(aggregates))
    )

    phase_window = Window.partitionBy(*SERIES_SORT_KEY, "phase")
    same_denominator, same_numerator = (
        F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in MEASURE_COLUMNS
    )
    was_published = F.col("old_reports").isNotNull()
    old_pbar = ratio(
        total("old_numerator", phase_window), total("old_denominator", phase_window)
    )
    status = (
        F.when(~was_published, "added")
        .when(same_denominator & same_numerator, "same")
        .otherwise("revised")
    )
    return assign_phases(points, spec.cutover).select(
        *SERIES_KEY,
        "snapshot_date",
        status.alias("status"),
        ratio("old_numerator", "old_denominator").alias("old_rate"),
        F.col("rate").alias("new_rate"),
        F.when(was_published, old_pbar).alias("old_pbar"),
        pooled_rate(phase_window).alias("new_pbar"),
    )
