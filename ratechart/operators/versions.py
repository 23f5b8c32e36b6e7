"""Operators for the effective-dated hierarchy. Periods are inclusive; a null end is open-ended.

Window partitions hold the distinct start dates of one code, or the end dates of one start date, so
their size is bounded by the number of calendar days regardless of how many rows a code has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, UNIT_COLUMNS
from ratechart.functions.codes import normalize_code
from ratechart.functions.dates import OPEN_END_DAY, end_day
from ratechart.operators.feeds import all_not_null
from ratechart.operators.joins import join_salted
from ratechart.operators.rates import sum_figures, with_rate
from ratechart.spec import DEFAULT_SPEC, ChartSpec, Match

VERSION_ATTRIBUTES = (*UNIT_COLUMNS, "org_kind")


def invalid_period_reason() -> Column:
    """Return why a period is invalid ("no_start" or "reversed"), or null if it is valid."""
    start = F.col("effective_from")
    return F.when(start.isNull(), "no_start").when(
        F.col("effective_to") < start, "reversed"
    )


def invalid_versions(hierarchy: DataFrame) -> DataFrame:
    """Return the rows that `compact_versions` rejects, with the reason for each."""
    return hierarchy.withColumn("reason", _invalid_version_reason()).filter(
        F.col("reason").isNotNull()
    )


def compact_versions(hierarchy: DataFrame) -> DataFrame:
    """Merge versions with identical attributes and duplicate, overlapping or adjacent periods."""
    version_window = Window.partitionBy(*VERSION_ATTRIBUTES).orderBy("effective_from")
    max_previous_end = F.max("last_day").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_day = F.nullif(F.max("last_day"), F.lit(OPEN_END_DAY))
    return (
        hierarchy.filter(_invalid_version_reason().isNull())
        .groupBy(*VERSION_ATTRIBUTES, "effective_from")
        .agg(
            F.max(end_day("effective_to")).alias("last_day"), F.count("*").alias("rows")
        )
        .withColumn("after_hole", F.unix_date("effective_from") > max_previous_end + 1)
        .withColumn("stretch", F.count_if("after_hole").over(version_window))
        .groupBy(*VERSION_ATTRIBUTES, "stretch")
        .agg(
            F.min("effective_from").alias("effective_from"),
            F.date_from_unix_date(last_day.cast("int")).alias("effective_to"),
            F.sum("rows").alias("merged_rows"),
        )
        .drop("stretch")
    )


def find_version_errors(hierarchy: DataFrame, match: Match = "fold") -> DataFrame:
    """Return periods that are invalid or not contiguous with the same code's earlier periods.

    fault is "no_start", "reversed", "overlap", "gap", or "conflict" for an otherwise valid period
    with multiple combinations of name and parent codes.
    """
    periods = (
        hierarchy.filter(all_not_null("leaf_code"))
        .groupBy(
            normalize_code("leaf_code", match).alias("unit_code"),
            "effective_from",
            "effective_to",
        )
        .agg(
            F.count_distinct(F.struct("leaf_name", "mid_code", "top_code")).alias(
                "variants"
            )
        )
        .withColumns(
            {"impossible": invalid_period_reason(), "last_day": end_day("effective_to")}
        )
    )
    # Among periods with the same start date, all but the shortest are flagged as overlaps. Only the
    # shortest is compared with the code's earlier periods, and it holds the group's latest end date.
    same_start_window = Window.partitionBy("unit_code", "effective_from", "impossible")
    end_date_cols = {
        "is_shortest": F.col("last_day") == F.min("last_day").over(same_start_window),
        "reach": F.max("last_day").over(same_start_window),
    }
    overlap_partition_key = F.when(~F.col("is_shortest"), F.col("effective_from"))
    preceding_window = (
        Window.partitionBy("unit_code", "impossible", overlap_partition_key)
        .orderBy("effective_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.col("uncovered")
    error_type = F.coalesce(
        "impossible",
        F.when(~F.col("is_shortest") | (gap_days < 0), "overlap")
        .when(gap_days > 0, "gap")
        .when(F.col("variants") > 1, "conflict"),
    )
    return (
        periods.withColumns(end_date_cols)
        .withColumn(
            "uncovered",
            F.unix_date("effective_from") - F.max("reach").over(preceding_window) - 1,
        )
        .select(
            "unit_code",
            "effective_from",
            "effective_to",
            error_type.alias("fault"),
            "variants",
            F.when(error_type == "gap", gap_days).cast("int").alias("gap_days"),
        )
        .filter(F.col("fault").isNotNull())
    )


def point_in_time_rates(
    reports: DataFrame, hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate dated unit reports by the unit's board and region as of the report date.

    If several versions are in effect, the latest start date takes precedence, with ties broken by
    the smallest codes. Unmatched reports get null codes, so every report is counted exactly once.
    """
    sum_cols = ["report_count", *MEASURE_COLUMNS]
    dated_reports = reports.filter(all_not_null("snapshot_date")).withColumn(
        "report_count", F.lit(1)
    )
    unit_code = normalize_code("org_code", spec.match).alias("unit_code")
    unit_totals = sum_figures(dated_reports, [unit_code, "snapshot_date"], sum_cols)

    version_sort_key = F.struct(
        -F.unix_date("effective_from"),
        F.col("mid_code").isNull(),
        "mid_code",
        F.col("top_code").isNull(),
        "top_code",
    )
    periods = (
        hierarchy.filter(F.col("org_kind") == spec.unit_kind)
        .groupBy(
            normalize_code("leaf_code", spec.match).alias("unit_code"),
            "effective_from",
            end_day("effective_to").alias("last_day"),
        )
        .agg(F.min(version_sort_key).alias("version"))
    )
    day = F.unix_date("snapshot_date")
    is_effective = day.between(F.unix_date("effective_from"), F.col("last_day"))
    totals_with_parents = (
        join_salted(unit_totals, periods, ["unit_code"], "left")
        .groupBy(*unit_totals.columns)
        .agg(F.min(F.when(is_effective, F.col("version"))).alias("version"))
        .select("version.mid_code", "version.top_code", "snapshot_date", *sum_cols)
    )
    return with_rate(
        sum_figures(
            totals_with_parents, ["mid_code", "top_code", "snapshot_date"], sum_cols
        )
    )


def _invalid_version_reason() -> Column:
    return F.when(F.col("leaf_code").isNull(), "no_code").otherwise(
        invalid_period_reason()
    )
