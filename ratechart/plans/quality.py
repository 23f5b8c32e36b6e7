"""Data quality reports for the feeds and their code mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratechart.operators import audits, feed_checks, reporting
from ratechart.plans.series import read_lookup
from ratechart.sources.inputs import Inputs
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def conflicting_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with conflicting versions and flag those whose maximum is not the latest."""
    return feed_checks.find_conflicting_values(Inputs(spark, data_dir).timed_feeds())


def suspected_keying_errors(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    factor: float = 5.0,
) -> DataFrame:
    """Find spikes over both the previous and next value, which deduplication by maximum keeps."""
    return feed_checks.suspected_keying_errors(
        Inputs(spark, data_dir).feeds(), spec, factor
    )


def feed_handover_overlap(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare the two feeds where they overlap on unit and date, and flag double counting."""
    return feed_checks.handover_overlap(Inputs(spark, data_dir).feeds(), spec)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both feeds in one scan: reporters and value quantiles per type, measure and year."""
    return feed_checks.profile_feeds(Inputs(spark, data_dir).feeds())


def code_mapping_audit(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report whether restatement drops, preserves or duplicates each reported code's measures."""
    lookup = read_lookup(spark, data_dir, spec)
    return audits.audit_code_mapping(Inputs(spark, data_dir).feeds(), lookup, spec)


def reconcile_reported_totals(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconcile reported board, region and national totals with the sums of their units."""
    lookup = read_lookup(spark, data_dir, spec)
    return audits.reconcile_totals(Inputs(spark, data_dir).feeds(), lookup, spec)


def reporting_gaps(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find runs of consecutive months in which a unit submitted no valid report."""
    return reporting.reporting_gaps(Inputs(spark, data_dir).feeds(), spec)


def stale_value_runs(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    min_snapshots: int = 4,
) -> DataFrame:
    """Find units that repeat values across snapshots, which makes a chart look falsely stable."""
    return reporting.stale_value_runs(
        Inputs(spark, data_dir).feeds(), spec, min_snapshots
    )


def reporting_coverage(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    timely_days: int = 30,
) -> DataFrame:
    """Measure reporting completeness and timeliness by region for the units active each month."""
    inputs = Inputs(spark, data_dir)
    versions = inputs.hierarchy_versions()
    return reporting.reporting_coverage(
        inputs.timed_feeds(), versions, spec, timely_days
    )


def rate_revision_triangle(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Track how late-arriving rows revise each month's overall rate, to decide when to publish."""
    return reporting.revision_triangle(Inputs(spark, data_dir).timed_feeds(), spec)
