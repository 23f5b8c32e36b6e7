"""Data quality metrics for unit reporting: gaps, stale values, coverage and timeliness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, REPORT_KEY, TOTAL_TYPE
from ratechart.functions.codes import normalize_code
from ratechart.functions.dates import end_day, is_month_end, lag_days, month_index
from ratechart.functions.proportions import ratio
from ratechart.operators.feeds import (
    all_not_null,
    largest_value,
    pivot_measures,
    filter_unit_measure_rows,
)
from ratechart.operators.series import with_run_number
from ratechart.spec import DEFAULT_SPEC, ChartSpec

REVISION_HORIZONS = (15, 30, 60, 90, 180, 365)


def reporting_gaps(feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row per gap between the months in which a unit reported both measures."""
    unit_rows = _rows_with_unit_code(feed, spec).withColumn(
        "month", F.trunc("snapshot_date", "month")
    )
    monthly_reports = pivot_measures(unit_rows, spec.measures, ["unit_code", "month"])
    previous_month = F.lag("month").over(
        Window.partitionBy("unit_code").orderBy("month")
    )
    return (
        monthly_reports.filter(all_not_null(*MEASURE_COLUMNS))
        .withColumn("previous", previous_month)
        .select(
            "unit_code",
            F.add_months("previous", 1).alias("first_month"),
            F.add_months("month", -1).alias("last_month"),
            (month_index("month") - month_index("previous") - 1).alias("month_count"),
        )
        .filter(F.col("month_count") > 0)
    )


def stale_value_runs(
    feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC, min_snapshots: int = 4
) -> DataFrame:
    """Find each unit's runs of at least `min_snapshots` snapshots with both measures unchanged."""
    unit_rows = _rows_with_unit_code(feed, spec)
    points = pivot_measures(unit_rows, spec.measures, ["unit_code", "snapshot_date"])
    return (
        with_run_number(
            points.filter(all_not_null(*MEASURE_COLUMNS)),
            ["unit_code"],
            F.struct(*MEASURE_COLUMNS),
        )
        .groupBy("unit_code", "run_no")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshot_count"),
            *(F.max(name).alias(name) for name in MEASURE_COLUMNS),
        )
        .filter(F.col("snapshot_count") >= min_snapshots)
        .drop("run_no")
    )


def reporting_coverage(
    feed: DataFrame,
    versions: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    timely_days: int = 30,
) -> DataFrame:
    """Count the active units, and those that reported a numerator, per region and month end.

    The median lag is exact. It is computed from a histogram of unit counts by lag in days, which
    avoids collecting all of a region's units in one task.
    """
    first_loads = (
        _rows_with_unit_code(feed, spec)
        .filter(F.col("measure") == spec.numerator_measure)
        .groupBy("unit_code", "snapshot_date")
        .agg(F.min(lag_days()).alias("lag"), F.lit(True).alias("reported"))
    )
    group_keys = ["top_code", "snapshot_date"]
    histogram = (
        _expected_units(feed, versions, spec)
        .join(first_loads, ["unit_code", "snapshot_date"], "left")
        .groupBy(*group_keys, "lag")
        .agg(
            F.count("*").alias("expected"),
            F.count("reported").alias("reported"),
            F.count("lag").alias("timed"),
        )
    )
    window = Window.partitionBy(*group_keys)
    lag = F.col("lag")
    median_offset = F.col("surplus")
    median_low = F.min(F.when(median_offset >= 0, lag))
    median_high = F.min(F.when(median_offset > 0, lag))
    return (
        histogram.withColumn(
            "surplus",
            2 * F.sum("timed").over(window.orderBy(lag)) - F.sum("timed").over(window),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("expected").alias("expected_units"),
            F.sum("reported").alias("reported_units"),
            F.sum(F.when(lag <= timely_days, F.col("timed")).otherwise(0)).alias(
                "timely_units"
            ),
            ((median_low + median_high) / 2).alias("median_lag_days"),
        )
    )


def revision_triangle(
    feed: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    horizons: Sequence[int] = REVISION_HORIZONS,
) -> DataFrame:
    """Sum the unit measures per snapshot date, as of each horizon in days after that date.

    completeness is the ratio of the numerator to its final value. Horizons are unpivoted only in
    the last step, to avoid duplicating feed rows per horizon.
    """
    horizon_aggs = {
        f"{name}_{days}": largest_value(measure, F.col("lag") <= days)
        for days in horizons
        for name, measure in spec.measures.items()
    }
    reports = (
        filter_unit_measure_rows(feed, spec)
        .filter(all_not_null("loaded_at"))
        .withColumn("lag", lag_days())
        .groupBy(*REPORT_KEY)
        .agg(
            largest_value(spec.numerator_measure).alias("final"),
            *(expr.alias(name) for name, expr in horizon_aggs.items()),
        )
    )

    def build_totals(days: int) -> Column:
        columns = {name: f"{name}_{days}" for name in MEASURE_COLUMNS}
        return F.struct(
            F.lit(days).alias("horizon_days"),
            F.count(F.coalesce(*columns.values())).alias("reporter_count"),
            *(
                F.sum(column).cast(TOTAL_TYPE).alias(name)
                for name, column in columns.items()
            ),
        )

    return (
        reports.groupBy("snapshot_date")
        .agg(
            F.array(*map(build_totals, horizons)).alias("totals"),
            F.sum("final").alias("final"),
        )
        .select("snapshot_date", F.inline("totals"), "final")
        .filter(F.col("reporter_count") > 0)
        .withColumns({"rate": ratio(), "completeness": ratio("numerator", "final")})
        .drop("final")
    )


def _rows_with_unit_code(feed: DataFrame, spec: ChartSpec) -> DataFrame:
    return filter_unit_measure_rows(feed, spec).withColumn(
        "unit_code", normalize_code("org_code", spec.match)
    )


def _expected_units(feed: DataFrame, versions: DataFrame, spec: ChartSpec) -> DataFrame:
    """Return the region and unit pairs in effect at each month end found in the feed."""
    # Twelve dates a year fit in one small array, which each version filters to its effective range.
    due_dates = (
        feed.select("snapshot_date")
        .filter(is_month_end("snapshot_date"))
        .distinct()
        .agg(F.collect_set("snapshot_date"))
        .scalar()
    )

    def is_effective_on(day: Column) -> Column:
        return (day >= F.col("effective_from")) & (
            F.unix_date(day) <= F.col("last_day")
        )

    return (
        versions.filter(
            all_not_null("leaf_code") & (F.col("org_kind") == spec.unit_kind)
        )
        .groupBy(
            "top_code",
            normalize_code("leaf_code", spec.match).alias("unit_code"),
            "effective_from",
        )
        .agg(F.max(end_day("effective_to")).alias("last_day"))
        .withColumn("due_dates", due_dates)
        .withColumn("snapshot_date", F.explode(F.filter("due_dates", is_effective_on)))
        .select("top_code", "unit_code", "snapshot_date")
        .distinct()
    )
