"""Audits of the dashboard build: code mapping, reconciliation of totals and invalid points."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, TOTAL_TYPE
from ratechart.functions.codes import normalize_code
from ratechart.functions.dates import phase_of
from ratechart.functions.proportions import total
from ratechart.operators.feeds import (
    all_not_null,
    filter_by_org_type,
    pivot_measures,
    unit_reports,
)
from ratechart.operators.rates import Level, expand_to_levels, figures_as_doubles
from ratechart.operators.restatement import scale_by_copies, restate
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def audit_code_mapping(
    feed: DataFrame, lookup: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report how many times restatement counts the measures of each reported unit code.

    misstated is the amount by which this overcounts the dashboard's denominator, or undercounts it
    if negative.
    """
    code_totals = (
        unit_reports(feed, spec)
        .groupBy("org_code")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.coalesce(F.sum("denominator"), F.lit(0))
            .cast(TOTAL_TYPE)
            .alias("denominator"),
        )
    )
    match_counts = (
        lookup.groupBy("source_key", "current_code", "copies")
        .agg(F.count("leaf_code").alias("units"))
        .groupBy("source_key")
        .agg(
            F.sum("copies").alias("crosswalk_rows"),
            F.sum(F.col("copies") * F.col("units")).alias("unit_matches"),
        )
    )
    matches = F.col("unit_matches")
    status = (
        F.when(F.col("crosswalk_rows") == 0, "no_crosswalk")
        .when(matches == 0, "no_current_unit")
        .when(matches == 1, "mapped")
        .otherwise("multiplied")
    )
    return (
        code_totals.join(
            match_counts,
            normalize_code("org_code", spec.match) == F.col("source_key"),
            "left",
        )
        .drop("source_key")
        .fillna(0, ["crosswalk_rows", "unit_matches"])
        .withColumn("status", status)
        .withColumn(
            "misstated", (F.col("denominator") * (matches - 1)).cast(TOTAL_TYPE)
        )
    )


def reconcile_totals(
    feed: DataFrame, lookup: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare reported board, region and national totals with those rebuilt from units.

    Both sides are mapped to the same keys and summed in a single aggregation, which avoids two
    roll-ups and a full outer join.
    """
    org_type = F.col("org_type")
    is_mapped_unit = org_type.isin(*spec.unit_types) & F.col("leaf_code").isNotNull()
    national_key = {"org_code": F.lit(spec.total_code)}
    levels = [
        Level(spec.board_level, {"org_code": "mid_code"}, is_mapped_unit),
        Level(spec.region_level, {"org_code": "top_code"}, is_mapped_unit),
        Level(spec.total_level, national_key, is_mapped_unit),
        Level(
            spec.board_level, {"org_code": "org_code"}, org_type.isin(*spec.board_types)
        ),
        Level(
            spec.region_level, {"org_code": "org_code"}, org_type == spec.region_type
        ),
        Level(spec.total_level, national_key, org_type == spec.total_type),
    ]
    reports = pivot_measures(filter_by_org_type(feed, *spec.org_types), spec.measures)
    restated = scale_by_copies(restate(reports, lookup, spec)).withColumn(
        "rebuilt", is_mapped_unit
    )

    side_conditions = {"rebuilt": F.col("rebuilt"), "reported": ~F.col("rebuilt")}
    sums = [
        total(name, where=condition).cast(TOTAL_TYPE).alias(f"{side}_{name}")
        for side, condition in side_conditions.items()
        for name in MEASURE_COLUMNS
    ]
    gaps = {
        f"{name}_gap": (F.col(f"rebuilt_{name}") - F.col(f"reported_{name}")).cast(
            TOTAL_TYPE
        )
        for name in MEASURE_COLUMNS
    }
    return (
        expand_to_levels(
            restated, levels, ["snapshot_date", "rebuilt", *MEASURE_COLUMNS]
        )
        .filter(all_not_null("org_code", "snapshot_date"))
        .groupBy("level", "org_code", "snapshot_date")
        .agg(*sums)
        .withColumns(gaps)
    )


def find_invalid_points(
    points: DataFrame, series_cols: Sequence[str], cutover: date
) -> DataFrame:
    """Return one row per point and problem that makes its rate or control limits undefined."""
    series_window = Window.partitionBy(*series_cols)
    phase_window = Window.partitionBy(*series_cols, "phase")
    checks = {
        "zero_denominator": F.col("denominator") == 0,
        "invalid_overall_centre": _is_invalid_pool(series_window),
        "invalid_phase_centre": F.col("phase").isNotNull()
        & _is_invalid_pool(phase_window),
    }
    problems = F.array(*(F.when(F.col(name), name) for name in checks))
    return figures_as_doubles(
        points.withColumn("phase", phase_of("snapshot_date", cutover))
        .withColumns(checks)
        .select(
            *series_cols,
            "snapshot_date",
            F.explode(problems).alias("problem"),
            *MEASURE_COLUMNS,
        )
        .filter(F.col("problem").isNotNull())
    )


def _is_invalid_pool(window: WindowSpec) -> Column:
    """Check if the pooled rate is undefined or outside [0, 1], avoiding division to stay exact."""
    n = total("denominator", window)
    x = total("numerator", window)
    zero = F.lit(0)
    return (n == 0) | (
        n.isNotNull() & ~x.between(F.least(n, zero), F.greatest(n, zero))
    )
