"""Data quality checks on raw feed rows: validation, conflicts, overlaps and profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import CELL_KEY, MEASURE_COLUMNS, REPORT_KEY, VALUE_TYPE
from ratechart.functions.codes import normalize_code, is_blank
from ratechart.functions.dates import is_month_end
from ratechart.functions.loads import latest_value
from ratechart.functions.proportions import ratio
from ratechart.operators.feeds import (
    all_not_null,
    largest_value,
    union_by_name,
    filter_unit_measure_rows,
)
from ratechart.operators.spreading import has_hot_code, spread, estimate_task_count
from ratechart.spec import DEFAULT_SPEC, KNOWN_MEASURES, ChartSpec

PROFILE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Sketch sizes. They give a standard error of 0.8% in counts, and a rank error of about 0.15%.
_HLL_LOG_REGISTERS = 14
_KLL_CAPACITY = 2000


def row_status(spec: ChartSpec = DEFAULT_SPEC) -> Column:
    """Return the first validation check that a feed row fails, or "ok"."""
    measure = F.col("measure")
    value = F.col("measure_value")
    has_blank_key = is_blank("org_type") | is_blank("org_code") | is_blank(measure)
    return (
        F.when(F.col("snapshot_date").isNull() | has_blank_key, "missing_key")
        .when(~F.col("org_type").isin(*spec.org_types), "unknown_type")
        .when(
            ~measure.isin(*KNOWN_MEASURES, *spec.measures.values()), "unknown_measure"
        )
        .when(~is_month_end("snapshot_date"), "off_cycle")
        .when(value.isNull(), "missing_value")
        .when(value < 0, "negative_value")
        .when((measure == spec.denominator_measure) & (value == 0), "zero_denominator")
        .otherwise("ok")
    )


def status_counts(validated: DataFrame) -> DataFrame:
    """Count total and duplicate rows per feed, date and status.

    Duplicates are rare, so map-side aggregation would hold a whole file in memory for little gain.
    It is used only for hot keys; all other rows are repartitioned first.
    """
    group_cols = ["feed", "snapshot_date", "status"]
    df = validated.select(
        *group_cols, "org_type", "org_code", "measure", "measure_value"
    )
    is_hot_key = has_hot_code(df)
    subsets = df.filter(is_hot_key), spread(
        df.filter(~is_hot_key), estimate_task_count(df), "org_code"
    )
    return (
        union_by_name(*(subset.groupBy(*df.columns).count() for subset in subsets))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )


def find_conflicting_values(feed: DataFrame) -> DataFrame:
    """Find cells that were reported with more than one distinct value.

    A cell is overstated if its largest value, which the dashboard uses, is not its latest.
    """
    distinct_values = (
        feed.filter(all_not_null("measure_value"))
        .groupBy(*CELL_KEY, "measure_value")
        .agg(F.count("*").alias("rows"), F.max("loaded_at").alias("loaded_at"))
    )
    return (
        distinct_values.groupBy(*CELL_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("value_count"),
            F.min("measure_value").alias("smallest_value"),
            F.max("measure_value").alias("largest_value"),
            latest_value().alias("latest_value"),
        )
        .filter(F.col("value_count") > 1)
        .withColumn("overstated", F.col("largest_value") > F.col("latest_value"))
    )


def handover_overlap(feeds: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Compare the measures of each unit and date found in both the "legacy" and "current" feeds.

    The dashboard deduplicates only on an exact match of type and code, so a measure reported under
    two different (type, code) pairs is flagged as counted_twice.
    """
    aggregates = {
        f"{feed}_{name}": largest_value(measure, F.col("feed") == feed)
        for feed in ("legacy", "current")
        for name, measure in spec.measures.items()
    }
    reports = (
        filter_unit_measure_rows(feeds, spec)
        .groupBy(*REPORT_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    pairs = [
        (F.col(f"legacy_{name}"), F.col(f"current_{name}")) for name in MEASURE_COLUMNS
    ]
    in_legacy, in_current = (
        F.coalesce(*feed_cols).isNotNull() for feed_cols in zip(*pairs)
    )
    same_denominator, same_numerator = (
        legacy.eqNullSafe(current) for legacy, current in pairs
    )
    return (
        reports.groupBy(
            normalize_code("org_code", spec.match).alias("unit_code"), "snapshot_date"
        )
        .agg(
            *(F.max(name).alias(name) for name in aggregates),
            F.greatest(*(F.count(F.coalesce(*pair)) for pair in pairs)).alias(
                "_spellings"
            ),
        )
        .filter(in_legacy & in_current)
        .withColumn("agrees", same_denominator & same_numerator)
        .withColumn("counted_twice", F.col("_spellings") > 1)
        .drop("_spellings")
    )


def profile_feeds(
    feeds: DataFrame, probabilities: Mapping[str, float] = PROFILE_QUANTILES
) -> DataFrame:
    """Profile the rows by feed, type, measure and year.

    Row counts are exact. Distinct reporters and quantiles are estimated in a single scan using
    fixed-size mergeable sketches. Values are scaled to integers before sketching, so each quantile
    is an actual reported value with no loss of precision.
    """
    scale_factor = 10**VALUE_TYPE.scale
    # Hash the code because the HLL sketch ignores empty strings.
    reporter_hash = F.when(F.col("org_code").isNotNull(), F.xxhash64("org_code"))
    scaled_value = (F.col("measure_value") * scale_factor).cast("long")
    sketches = feeds.groupBy(
        "feed", "org_type", "measure", F.year("snapshot_date").alias("snapshot_year")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("measure_value").isNull()).alias("null_values"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(reporter_hash, _HLL_LOG_REGISTERS)
        ).alias("reporter_count"),
        F.kll_sketch_agg_bigint(scaled_value, _KLL_CAPACITY).alias("_values"),
    )

    def estimate_quantile(probability: float) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("_values", F.lit(probability)).cast(
            "decimal(20,0)"
        )
        return F.when(
            F.col("row_count") > F.col("null_values"),
            (estimate / scale_factor).cast(VALUE_TYPE),
        )

    quantiles = {
        name: estimate_quantile(probability)
        for name, probability in probabilities.items()
    }
    return sketches.withColumns(quantiles).drop("_values")


def suspected_keying_errors(
    feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC, factor: float = 5
) -> DataFrame:
    """Find cells whose largest value exceeds `factor` times that of both adjacent snapshots.

    The dashboard uses the largest value, so a data entry error persists even after the reporter
    sends the correct value, which appears here as smallest_value. Only positive values are checked.

    A reporter's series continues when its org_type label changes. Its first and latest snapshots
    are each compared with their only neighbour.
    """
    org_type = F.col("org_type")
    tier = F.when(org_type.isin(*spec.unit_types), spec.unit_types[0])
    tier = tier.when(org_type.isin(*spec.board_types), spec.board_types[0]).otherwise(
        org_type
    )

    def get_preceding_value(sort_key: Column) -> Column:
        series_window = Window.partitionBy("org_code", "measure", "_tier").orderBy(
            sort_key
        )
        preceding_window = series_window.rangeBetween(Window.unboundedPreceding, -1)
        return F.max(F.struct(sort_key, "largest_value")).over(preceding_window)[
            "largest_value"
        ]

    day = F.unix_date("snapshot_date")
    neighbours = {
        "previous_value": get_preceding_value(day),
        "next_value": get_preceding_value(-day),
    }
    return (
        feed.filter(all_not_null(*CELL_KEY) & (F.col("measure_value") > 0))
        .groupBy(*CELL_KEY)
        .agg(
            F.max("measure_value").alias("largest_value"),
            F.min("measure_value").alias("smallest_value"),
        )
        .withColumn("_tier", tier)
        .withColumns(neighbours)
        .withColumn("times_neighbours", ratio("largest_value", F.greatest(*neighbours)))
        .filter(F.col("times_neighbours") > factor)
        .drop("_tier")
    )
