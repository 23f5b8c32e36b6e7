"""Jobs that build the dashboard, either end to end or one persisted stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratechart.columns import SERIES_KEY
from ratechart.operators import dashboard, feeds, p_charts, parity
from ratechart.operators.joins import replicate_rows
from ratechart.operators.rates import figures_as_doubles
from ratechart.operators.restatement import current_units, restate
from ratechart.plans.series import read_lookup, read_rates
from ratechart.sources.folders import output_folder
from ratechart.sources.inputs import Inputs
from ratechart.sources.tables import append_to_table, publish_table, replace_table
from ratechart.spec import DEFAULT_SPEC, ChartSpec

DASHBOARD_TABLE = "dashboard"


def rate_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rebuild and publish the control-chart table at unit, board, region and national level.

    All four inputs are validated before anything is written. The stages run as a single plan with
    no staging tables, and a rerun overwrites the published table.
    """
    chart = phased_p_chart(spark, data_dir, spec)
    path = f"{output_folder(spark, output_dir)}/{DASHBOARD_TABLE}"
    return publish_table(chart, path, spec.on_invalid)


def phased_p_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Preview the dashboard's rows without publishing them."""
    inputs = Inputs(spark, data_dir)
    return dashboard.build_dashboard(
        [inputs.feeds()], inputs.crosswalk(), inputs.hierarchy(), spec
    )


def current_hierarchy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the lookup table that maps each current unit to its board and region."""
    units = current_units(Inputs(spark, data_dir).hierarchy(), spec)
    return replace_table(units, f"{output_folder(spark, output_dir)}/current_hierarchy")


def consolidate_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the legacy feed and append the current feed to form a single history table.

    Rows are not filtered or deduplicated. Each run overwrites the table first, so it is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    legacy = inputs.feed("legacy")
    current = inputs.feed("current")
    path = f"{output_folder(spark, output_dir)}/feed"
    replace_table(legacy, path)
    return append_to_table(current, path)


def pivot_measures(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Pivot to one row per reporter and date, taking the maximum when a measure is duplicated."""
    return feeds.pivot_measures(Inputs(spark, data_dir).feeds(), spec.measures)


def restate_codes(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Map unit reports to current codes, with one row for each time a report is counted."""
    reports = feeds.unit_reports(Inputs(spark, data_dir).feeds(), spec)
    lookup = replicate_rows(read_lookup(spark, data_dir, spec), "copies")
    return restate(reports, lookup, spec).drop("copies")


def multilevel_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the measures and rate per series and date, including series of unmapped reports."""
    rates = figures_as_doubles(read_rates(spark, data_dir, spec)).select(
        *dashboard.RATES_COLUMNS
    )
    return publish_table(
        rates, f"{output_folder(spark, output_dir)}/rates", spec.on_invalid
    )


def p_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write each series' full-history centre line and per-point control limits."""
    chart = dashboard.overall_chart(read_rates(spark, data_dir, spec), spec)
    path = f"{output_folder(spark, output_dir)}/overall_chart"
    return publish_table(chart, path, spec.on_invalid)


def phase_centre_lines(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each series' overall, pre-cutover and post-cutover pooled centre lines."""
    rates = read_rates(spark, data_dir, spec)
    return figures_as_doubles(
        p_charts.phase_centre_lines(rates, SERIES_KEY, spec.cutover)
    )


def overall_chart_by_code(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join full-history chart lines to points on code only, for report migration parity checks."""
    return parity.overall_chart_by_code(read_rates(spark, data_dir, spec), spec)


def dashboard_by_code(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join all chart lines to points on code only, for report migration parity checks."""
    return parity.dashboard_by_code(read_rates(spark, data_dir, spec), spec)
