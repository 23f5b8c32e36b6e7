"""Pivot long-format feeds with duplicate and revised values into one wide report per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.columns import REPORT_KEY
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and widening to common types."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by position and deduplicate. Column names come from the first."""
    return reduce(lambda acc, df: acc.union(df), dfs).distinct()


def filter_by_org_type(feed: DataFrame, *org_types: str) -> DataFrame:
    """Keep rows whose org_type exactly matches one of `org_types`."""
    return feed.filter(F.col("org_type").isin(*org_types))


def all_not_null(*columns: str) -> Column:
    """Build a predicate that no column is null. Unlike dropna, it is pushed down to Parquet."""
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in columns)
    )


def largest_value(measure: str, condition: Column | None = None) -> Column:
    """Build an aggregate for a measure's maximum value, optionally filtered by `condition`."""
    is_measure = F.col("measure") == measure
    return F.max(
        F.when(
            is_measure if condition is None else is_measure & condition,
            F.col("measure_value"),
        )
    )


def pivot_measures(
    feed: DataFrame, measures: Mapping[str, str], keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Pivot to one row per key, with a column holding the maximum value of each measure.

    A key with none of the requested measures still produces a row of nulls. Conditional
    aggregation needs one shuffle where `pivot` needs two. It also aggregates map-side, so a
    reporter's resubmissions shuffle only one row per task and date.

    Args:
        measures: Mapping from output column name to feed measure.
    """
    return feed.groupBy(*keys).agg(
        *(largest_value(measure).alias(column) for column, measure in measures.items())
    )


def unit_reports(feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the denominator and numerator of each unit report, under its reported org_code."""
    return pivot_measures(filter_by_org_type(feed, *spec.unit_types), spec.measures)


def charted_reports(feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the unit and national reports used by the dashboard."""
    return pivot_measures(filter_by_org_type(feed, *spec.charted_types), spec.measures)


def filter_unit_measure_rows(
    feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Keep unit-level denominator and numerator rows with a non-null code, date and value."""
    return filter_by_org_type(feed, *spec.unit_types).filter(
        F.col("measure").isin(*spec.measures.values())
        & all_not_null("org_code", "snapshot_date", "measure_value")
    )
