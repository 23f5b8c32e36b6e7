"""Incremental aggregates for dashboard points that support adding and retracting reports.

Alongside its two measures, each aggregate stores a report count and a non-null count per measure.
These detect when a retraction makes a measure null again or removes a point's last report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, SERIES_KEY
from ratechart.functions.codes import normalize_code
from ratechart.operators.joins import join_null_safe
from ratechart.operators.rates import (
    expand_to_levels,
    dashboard_levels,
    filter_identified_series,
    sum_figures,
    with_rate,
)
from ratechart.operators.restatement import scale_by_copies
from ratechart.operators.spreading import has_hot_code
from ratechart.spec import DEFAULT_SPEC, ChartSpec

ADDITIVE_COLUMNS = (*MEASURE_COLUMNS, "denominators", "numerators", "reports")

_MANY_SOURCES = 200


def series_links(lookup: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Map each source_key to its published series, with the mapping's multiplicity in copies.

    National reports use a null source_key.
    """
    nation = lookup.sparkSession.range(1, numPartitions=1).select(
        F.lit(spec.total_type).alias("org_type"), F.lit(1).alias("copies")
    )
    units = lookup.withColumn("org_type", F.lit(spec.unit_types[0]))
    sources = units.unionByName(nation, allowMissingColumns=True)
    mappings = filter_identified_series(
        expand_to_levels(sources, dashboard_levels(spec), ["source_key", "copies"])
    )
    return sum_figures(mappings, ["source_key", *SERIES_KEY], ["copies"])


def with_source_key(df: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the join key for `series_links`, keeping only national rows and unit rows with a code."""
    is_unit = F.col("org_type").isin(*spec.unit_types)
    keyed = df.withColumn(
        "source_key", F.when(is_unit, normalize_code("org_code", spec.match))
    )
    return keyed.filter(
        F.col("source_key").isNotNull() | (F.col("org_type") == spec.total_type)
    )


def sum_per_series(
    reports: DataFrame,
    mappings: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    keys: Sequence[str] = ("snapshot_date",),
    value_cols: Sequence[str] = ADDITIVE_COLUMNS,
) -> DataFrame:
    """Sum report values, grouped by series and the additional `keys`."""
    return sum_figures(
        _linked(reports, mappings, spec, value_cols), [*SERIES_KEY, *keys], value_cols
    )


def partial_sums_per_series(
    reports: DataFrame, mappings: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return partial aggregates of `sum_per_series`, few enough for each series to fit in one task.

    Only series with many sources, such as regions, are pre-aggregated. For the rest, the extra
    shuffle would barely reduce the row count.
    """
    is_hot = has_hot_code(mappings, _MANY_SOURCES)
    # A sort-merge join keeps each source's rows together, so name columns compress in a shuffle.
    mappings = mappings.hint("merge")
    sums = sum_per_series(reports, mappings.filter(is_hot), spec)
    return sums.union(
        _linked(reports, mappings.filter(~is_hot), spec, ADDITIVE_COLUMNS).select(
            *sums.columns
        )
    )


def with_counts(reports: DataFrame) -> DataFrame:
    """Add the count columns listed in ADDITIVE_COLUMNS."""
    non_null_counts = {
        f"{name}s": F.col(name).isNotNull().cast("long") for name in MEASURE_COLUMNS
    }
    return reports.withColumns(non_null_counts | {"reports": F.lit(1).cast("long")})


def apply_sign(sums: DataFrame, sign: Column | int) -> DataFrame:
    """Multiply the additive columns by 1 for additions or -1 for retractions."""
    is_negative = F.lit(sign) < 0
    return sums.withColumns(
        {
            name: F.when(is_negative, -F.col(name)).otherwise(F.col(name))
            for name in ADDITIVE_COLUMNS
        }
    )


def drop_zero_deltas(deltas: DataFrame) -> DataFrame:
    """Drop deltas whose additive columns are all zero or null."""
    return deltas.filter(F.greatest(*(F.col(name) != 0 for name in ADDITIVE_COLUMNS)))


def sums_to_points(sums: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Convert the aggregates to points matching the output of `rates.multilevel_rates`."""
    measures = (
        F.when(F.col(f"{name}s") > 0, F.col(name)).alias(name)
        for name in MEASURE_COLUMNS
    )
    keys = (name for name in sums.columns if name not in ADDITIVE_COLUMNS)
    points = sums.filter(F.col("reports") > 0).select(*keys, *measures)
    return with_rate(points, spec.on_invalid)


def _linked(
    reports: DataFrame, mappings: DataFrame, spec: ChartSpec, value_cols: Sequence[str]
) -> DataFrame:
    keyed = with_source_key(reports, spec).drop("org_code")
    return scale_by_copies(join_null_safe(keyed, mappings, ["source_key"]), value_cols)
