"""Jobs for organisation reference data: hierarchy versions, mergers and splits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.operators import successions, versions
from ratechart.operators.feeds import unit_reports
from ratechart.operators.rates import figures_as_doubles
from ratechart.sources.folders import output_folder
from ratechart.sources.inputs import Inputs
from ratechart.sources.tables import replace_table
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def compact_hierarchy_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hierarchy with redundant versions merged, and quarantine invalid versions."""
    path = f"{output_folder(spark, output_dir)}/compact_hierarchy"
    hierarchy = Inputs(spark, data_dir).hierarchy_versions()
    replace_table(versions.invalid_versions(hierarchy), f"{path}_quarantine")
    return replace_table(versions.compact_versions(hierarchy), path)


def hierarchy_version_errors(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find overlaps, gaps and invalid date ranges in the hierarchy's validity periods."""
    return versions.find_version_errors(
        Inputs(spark, data_dir).hierarchy_versions(), spec.match
    )


def rates_as_organised_then(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute point-in-time board rates using the hierarchy valid on each snapshot date."""
    inputs = Inputs(spark, data_dir)
    reports = unit_reports(inputs.feeds(), spec)
    return figures_as_doubles(
        versions.point_in_time_rates(reports, inputs.hierarchy_versions(), spec)
    )


def resolve_successor_chains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rebuild and write the crosswalk by resolving every code to its final successors."""
    crosswalk = successions.final_successors(
        Inputs(spark, data_dir).successions(), spec.match
    )
    return replace_table(
        crosswalk, f"{output_folder(spark, output_dir)}/rebuilt_crosswalk"
    )


def crosswalk_disagreements(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    as_of: date = date(2024, 3, 31),
) -> DataFrame:
    """Compare the manually maintained crosswalk with the successions effective by `as_of`."""
    inputs = Inputs(spark, data_dir)
    date_col = F.col("effective_date")
    effective_successions = inputs.successions().filter(
        date_col.isNull() | (date_col <= F.lit(as_of))
    )
    return successions.crosswalk_disagreements(
        inputs.crosswalk(), effective_successions, spec.match
    )


def stable_reporting_areas(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute rates for areas whose boundaries are stable across all mergers and splits."""
    inputs = Inputs(spark, data_dir)
    reports = unit_reports(inputs.feeds(), spec)
    return figures_as_doubles(
        successions.stable_area_rates(reports, inputs.successions(), spec.match)
    )


def apportion_split_history(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Allocate history to successors by population share to avoid double counting splits."""
    inputs = Inputs(spark, data_dir)
    reports = unit_reports(inputs.feeds(), spec)
    return successions.apportion_history(reports, inputs.successions(), spec.match)
