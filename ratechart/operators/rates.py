"""Aggregate reports into rate series at one or all levels of a hierarchy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, UNIT_KEY
from ratechart.functions import ColumnOrName, as_column
from ratechart.functions.proportions import as_double, ratio
from ratechart.operators.feeds import (
    all_not_null,
    pivot_measures,
    filter_unit_measure_rows,
)
from ratechart.operators.restatement import scale_by_copies, crosswalk_links, restate
from ratechart.spec import DEFAULT_SPEC, ChartSpec, OnInvalid


@dataclass(frozen=True, eq=False)
class Level:
    """One level of a hierarchy.

    Attributes:
        label: The value of the level column.
        key: The string columns that identify a series at this level, keyed by output name.
            Columns defined only by other levels are null.
        where: Filter for the rows included in this level. Defaults to all rows.
    """

    label: str
    key: Mapping[str, ColumnOrName]
    where: Column | None = None


def sum_figures(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value_cols: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Return the exact sum of each value column per key, or null if all its values are null."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def with_rate(sums: DataFrame, on_invalid: OnInvalid = "null") -> DataFrame:
    """Add the rate column."""
    return sums.withColumn("rate", ratio(on_invalid=on_invalid))


def figures_as_doubles(points: DataFrame) -> DataFrame:
    """Cast the denominator and numerator to double for output. Call after all aggregation."""
    return points.withColumns({name: as_double(name) for name in MEASURE_COLUMNS})


def expand_to_levels(
    df: DataFrame, levels: Sequence[Level], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per matching level, with that level's series key."""
    key_names = dict.fromkeys(name for level in levels for name in level.key)
    null_string = F.lit(None).cast("string")

    def build_series_key(level: Level) -> Column:
        label = (
            F.lit(level.label)
            if level.where is None
            else F.when(level.where, level.label)
        )
        key = (
            as_column(level.key.get(name, null_string)).alias(name)
            for name in key_names
        )
        return F.struct(label.alias("level"), *key)

    exploded = df.select(F.inline(F.array(*map(build_series_key, levels))), *keep_cols)
    return exploded.filter(F.col("level").isNotNull())


def roll_up(
    df: DataFrame, levels: Sequence[Level], value_cols: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Sum the value columns per series and date at all levels, in one scan and one shuffle.

    Partial aggregation means a region shuffles only one row per task and date.
    """
    exploded = expand_to_levels(df, levels, ["snapshot_date", *value_cols])
    return sum_figures(
        exploded,
        [name for name in exploded.columns if name not in value_cols],
        value_cols,
    )


def dashboard_levels(spec: ChartSpec = DEFAULT_SPEC) -> list[Level]:
    """Return the unit, board, region and national levels.

    The first three are aggregated from units. The national series is used as reported, since
    reorganisations do not affect it, so it may differ from the sum of the regions.
    """
    is_unit = F.col("org_type").isin(*spec.unit_types)
    unit = {"org_name": "leaf_name", "org_code": "leaf_code", "mid_name": "mid_name"}
    board = {
        "org_name": "mid_name",
        "org_code": "mid_code",
        "mid_name": "mid_name",
        "top_name": "top_name",
    }
    region = {"org_name": "top_name", "org_code": "top_code", "top_name": "top_name"}
    nation = {"org_name": F.lit(spec.total_code), "org_code": F.lit(spec.total_code)}
    return [
        Level(spec.unit_level, unit, is_unit),
        Level(spec.board_level, board, is_unit),
        Level(spec.region_level, region, is_unit),
        Level(spec.total_level, nation, F.col("org_type") == spec.total_type),
    ]


def multilevel_rates(
    reports: DataFrame,
    lookup: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    value_cols: Sequence[str] = MEASURE_COLUMNS,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the points of every dashboard series, keeping measure values exact.

    Reports that match no current unit form a series with a null org_code at each level aggregated
    from units, which shows how much data the lookups fail to map.

    Args:
        reports: The result of `feeds.charted_reports`. Reports must be pivoted first, or merged
            organisations would get the maximum of their values instead of the sum.
        lookup: The result of `restatement.unit_lookup`.
        value_cols: The columns to sum, including denominator and numerator.
        tasks: See `restatement.restate`.
    """
    restated = scale_by_copies(restate(reports, lookup, spec, tasks=tasks), value_cols)
    return with_rate(
        roll_up(restated, dashboard_levels(spec), value_cols), spec.on_invalid
    )


def filter_identified_series(rates: DataFrame) -> DataFrame:
    """Keep the series with a non-null org_code. Only these are published."""
    return rates.filter(F.col("org_code").isNotNull())


def filter_valid_points(sums: DataFrame) -> DataFrame:
    """Keep rows with a non-null numerator and a positive denominator."""
    return sums.filter(F.col("numerator").isNotNull() & (F.col("denominator") > 0))


def sum_by_unit(
    reports: DataFrame,
    crosswalk: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    value_cols: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Sum reports per current_code and date, dropping null keys. No hierarchy is required."""
    keys = [*UNIT_KEY, "snapshot_date"]
    restated = restate(
        reports, crosswalk_links(crosswalk, spec.match), spec, how="inner"
    )
    return sum_figures(
        scale_by_copies(restated.filter(all_not_null(*keys)), value_cols),
        keys,
        value_cols,
    )


def unit_points(
    feed: DataFrame, crosswalk: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the valid points per current_code, the input to the unit charts and models."""
    reports = pivot_measures(filter_unit_measure_rows(feed, spec), spec.measures)
    return with_rate(filter_valid_points(sum_by_unit(reports, crosswalk, spec)))
