"""Jobs that materialise intermediate tables, for clusters with frequent executor loss.

Lost shuffle data is recomputed from the last staging table instead of the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratechart.operators.dashboard import chart_rates
from ratechart.operators.feeds import charted_reports
from ratechart.operators.rates import multilevel_rates
from ratechart.operators.spreading import estimate_task_count
from ratechart.plans.dashboard import DASHBOARD_TABLE
from ratechart.plans.series import read_lookup
from ratechart.sources.folders import output_folder, staging_folder
from ratechart.sources.inputs import FEED_TABLES, Inputs
from ratechart.sources.tables import (
    append_to_table,
    create_table,
    publish_table,
    replace_table,
)
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def staged_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Publish the dashboard using staging tables, which are dropped afterwards."""
    feed = Inputs(spark, data_dir).feeds()
    lookup = read_lookup(spark, data_dir, spec)
    path = f"{output_folder(spark, output_dir)}/{DASHBOARD_TABLE}"
    with staging_folder(spark) as staging_dir:
        lookup = create_table(lookup, f"{staging_dir}/lookup")
        reports = create_table(charted_reports(feed, spec), f"{staging_dir}/reports")
        rates = multilevel_rates(reports, lookup, spec, tasks=estimate_task_count(feed))
        rates = create_table(rates, f"{staging_dir}/rates")
        return publish_table(chart_rates(rates, spec), path, spec.on_invalid)


def archive_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Archive a release's source reports in a new table, never overwriting an existing archive."""
    reports = charted_reports(Inputs(spark, data_dir).feeds(), spec)
    return create_table(reports, f"{output_folder(spark, output_dir)}/archived_reports")


def store_reports_by_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write legacy feed reports, then append current ones, without deduplicating across feeds."""
    inputs = Inputs(spark, data_dir)
    legacy, current = (
        charted_reports(inputs.feed(label), spec) for label in FEED_TABLES
    )
    path = f"{output_folder(spark, output_dir)}/reports_by_feed"
    replace_table(legacy, path)
    return append_to_table(current, path)


def store_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Create or overwrite the lookup table mapping reported codes to current organisations."""
    lookup = read_lookup(spark, data_dir, spec)
    return replace_table(lookup, f"{output_folder(spark, output_dir)}/unit_lookup")
