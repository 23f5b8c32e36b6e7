"""Intermediate results of the dashboard pipeline, for tracing the lineage of a published value.

The jobs are listed in pipeline order and use the same operators as the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, REPORT_KEY, SERIES_KEY, UNIT_COLUMNS
from ratechart.functions.codes import normalize_code
from ratechart.functions.dates import is_after, is_before, phase_of
from ratechart.functions.proportions import binomial_sigma
from ratechart.operators import feeds, p_charts, rates, restatement
from ratechart.operators.dashboard import PHASE_LINES, RATES_COLUMNS
from ratechart.operators.joins import join_salted
from ratechart.plans.series import read_lookup, read_rates
from ratechart.sources.inputs import FEED_TABLES, Inputs
from ratechart.spec import DEFAULT_SPEC, ChartSpec

# Analyst-facing aliases for the hierarchy columns.
_COLUMN_ALIASES = {
    "leaf_code": "unit_code",
    "leaf_name": "unit_name",
    "mid_code": "board_code",
    "mid_name": "board_name",
    "top_code": "region_code",
    "top_name": "region_name",
}


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of both feeds, each tagged with its source feed."""
    return Inputs(spark, data_dir).feeds()


def combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both feeds, keeping duplicates."""
    return feeds.union_by_name(*map(Inputs(spark, data_dir).feed, FEED_TABLES))


def distinct_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both feeds, deduplicated within and across feeds."""
    return feeds.union_distinct(*map(Inputs(spark, data_dir).feed, FEED_TABLES))


def unit_rows(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return unit-level feed rows, under either the legacy or the current organisation type."""
    return feeds.filter_by_org_type(combined_feeds(spark, data_dir), *spec.unit_types)


def national_rows(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return national-level feed rows."""
    return feeds.filter_by_org_type(combined_feeds(spark, data_dir), spec.total_type)


def rows_before_cutover(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the feed rows in the pre-cutover phase."""
    return combined_feeds(spark, data_dir).filter(
        is_before("snapshot_date", spec.cutover)
    )


def rows_after_cutover(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the feed rows in the post-cutover phase."""
    return combined_feeds(spark, data_dir).filter(
        is_after("snapshot_date", spec.cutover)
    )


def report_figures(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each charted report with its measures cast to double, as they are published."""
    return rates.figures_as_doubles(
        feeds.charted_reports(combined_feeds(spark, data_dir), spec)
    )


def report_phases(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the phase of each charted report. Reports with a null phase are never published."""
    reports = feeds.charted_reports(combined_feeds(spark, data_dir), spec)
    return reports.select(
        *REPORT_KEY, phase_of("snapshot_date", spec.cutover).alias("phase")
    )


def national_reports(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each national report with the constant labels of the national series."""
    reports = feeds.pivot_measures(national_rows(spark, data_dir, spec), spec.measures)
    national_level = rates.dashboard_levels(spec)[-1]
    reports = reports.withColumn("reported_code", F.col("org_code"))
    return rates.expand_to_levels(
        reports, [national_level], ["reported_code", "snapshot_date", *MEASURE_COLUMNS]
    )


def totals_by_type(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Sum the measures by organisation type and date, before any lookup joins."""
    reports = feeds.pivot_measures(combined_feeds(spark, data_dir), spec.measures)
    return rates.figures_as_doubles(
        rates.sum_figures(reports, ["org_type", "snapshot_date"])
    )


def rates_by_type(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the overall rate by organisation type and date. Rates should match across types."""
    return rates.with_rate(totals_by_type(spark, data_dir, spec), spec.on_invalid)


def hierarchy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hierarchy rows."""
    return Inputs(spark, data_dir).hierarchy()


def current_versions(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the open-ended unit versions, keeping duplicates."""
    return restatement.current_versions(hierarchy_rows(spark, data_dir), spec)


def current_units(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the distinct current units."""
    return restatement.current_units(hierarchy_rows(spark, data_dir), spec)


def unit_directory(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return current units with their boards and regions, using analyst-facing column names."""
    return current_units(spark, data_dir, spec).withColumnsRenamed(_COLUMN_ALIASES)


def unit_series(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the three series each current unit rolls up to. Names unused by a level are null."""
    levels = [
        rates.Level(level.label, level.key)
        for level in rates.dashboard_levels(spec)[:-1]
    ]
    return rates.expand_to_levels(
        current_units(spark, data_dir, spec), levels, ["leaf_code"]
    )


def code_matches(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Left join each distinct raw unit code to the crosswalk on the normalised code."""
    reported = unit_rows(spark, data_dir, spec).select("org_code").distinct()
    reported = reported.withColumn("key", normalize_code("org_code", spec.match))
    crosswalk = Inputs(spark, data_dir).crosswalk().distinct()
    crosswalk = crosswalk.withColumn("key", normalize_code("source_code", spec.match))
    matches = join_salted(reported, crosswalk, ["key"], "left").drop("key")
    return matches.withColumn(
        "spelled_alike", F.col("org_code") == F.col("source_code")
    )


def linked_reports(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join unit reports to the crosswalk, adding current_code and the mapping's multiplicity."""
    inputs = Inputs(spark, data_dir)
    mappings = restatement.crosswalk_links(inputs.crosswalk(), spec.match)
    return restatement.restate(feeds.unit_reports(inputs.feeds(), spec), mappings, spec)


def reports_with_hierarchy(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return unit reports after the hierarchy join, with their current unit, board and region."""
    reports = feeds.unit_reports(combined_feeds(spark, data_dir), spec)
    enriched = restatement.restate(reports, read_lookup(spark, data_dir, spec), spec)
    return enriched.select(
        *REPORT_KEY, *MEASURE_COLUMNS, "current_code", "copies", *UNIT_COLUMNS
    )


def unit_rates(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute rates for current units, including data from their merged predecessors."""
    return _rates_at_level(spark, data_dir, spec, spec.unit_level)


def board_rates(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute rates for current boards, rolled up from their units."""
    return _rates_at_level(spark, data_dir, spec, spec.board_level)


def region_rates(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute rates for current regions, rolled up from their units."""
    return _rates_at_level(spark, data_dir, spec, spec.region_level)


def national_rates(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute national rates directly from the national reports, with no lookup join."""
    keys = ["level", "org_code", "org_name", "snapshot_date"]
    totals = rates.sum_figures(national_reports(spark, data_dir, spec), keys)
    return _as_rates(totals, spec)


def series_phases(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the distinct (series, phase) pairs, each of which has its own centre line."""
    points = p_charts.assign_phases(
        rates.filter_identified_series(read_rates(spark, data_dir, spec)), spec.cutover
    )
    return points.select(*SERIES_KEY, "phase").distinct()


def series_totals(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the totals used to compute each series' full-history centre line."""
    centre_lines = p_charts.centre_lines(read_rates(spark, data_dir, spec), SERIES_KEY)
    return rates.figures_as_doubles(centre_lines)


def phase_totals(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the totals used to compute each series' pre- and post-cutover centre lines."""
    points = p_charts.assign_phases(read_rates(spark, data_dir, spec), spec.cutover)
    return rates.figures_as_doubles(
        p_charts.centre_lines(points, [*SERIES_KEY, "phase"])
    )


def unmapped_figures(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Sum measures with no matching organisation by level and date. These are not published."""
    unmapped = read_rates(spark, data_dir, spec).filter(F.col("org_code").isNull())
    return rates.figures_as_doubles(
        rates.sum_figures(unmapped, ["level", "snapshot_date"])
    )


def point_limits(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each point's full-history control limits and the denominator that sets their width."""
    chart = p_charts.p_chart(
        rates.filter_identified_series(read_rates(spark, data_dir, spec)),
        SERIES_KEY,
        spec,
    )
    chart = rates.figures_as_doubles(chart)
    return chart.select(*SERIES_KEY, "snapshot_date", "denominator", *PHASE_LINES)


def point_standard_errors(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the standard error of each point around its full-history centre line."""
    sigma = binomial_sigma("pbar", on_invalid=spec.on_invalid)
    return (
        point_limits(spark, data_dir, spec)
        .drop("ucl", "lcl")
        .withColumn("sigma", sigma)
    )


def _rates_at_level(
    spark: SparkSession, data_dir: str, spec: ChartSpec, label: str
) -> DataFrame:
    levels = [level for level in rates.dashboard_levels(spec) if level.label == label]
    restated = restatement.scale_by_copies(
        reports_with_hierarchy(spark, data_dir, spec)
    )
    return _as_rates(rates.roll_up(restated, levels), spec)


def _as_rates(totals: DataFrame, spec: ChartSpec) -> DataFrame:
    """Compute one level's rates, null-filling missing key columns so levels can be unioned."""
    null_cols = {
        name: F.lit(None).cast("string")
        for name in SERIES_KEY
        if name not in totals.columns
    }
    points = rates.with_rate(totals.withColumns(null_cols), spec.on_invalid)
    return rates.figures_as_doubles(points).select(*RATES_COLUMNS)
