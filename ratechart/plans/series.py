"""Shared readers that build the multi-level and unit-level series from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratechart.operators.feeds import charted_reports
from ratechart.operators.rates import multilevel_rates, unit_points
from ratechart.operators.restatement import unit_lookup
from ratechart.sources.inputs import Inputs
from ratechart.spec import ChartSpec


def read_lookup(spark: SparkSession, data_dir: str, spec: ChartSpec) -> DataFrame:
    """Return the lookup from each reported code to its current units, boards and regions."""
    inputs = Inputs(spark, data_dir)
    return unit_lookup(inputs.crosswalk(), inputs.hierarchy(), spec)


def read_rates(spark: SparkSession, data_dir: str, spec: ChartSpec) -> DataFrame:
    """Return the dashboard's rate series at all four hierarchy levels."""
    reports = charted_reports(Inputs(spark, data_dir).feeds(), spec)
    return multilevel_rates(reports, read_lookup(spark, data_dir, spec), spec)


def read_unit_points(spark: SparkSession, data_dir: str, spec: ChartSpec) -> DataFrame:
    """Return the valid data points for each current unit code."""
    inputs = Inputs(spark, data_dir)
    return unit_points(inputs.feeds(), inputs.crosswalk(), spec)
