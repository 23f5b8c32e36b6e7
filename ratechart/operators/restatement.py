"""Restate reports by mapping historical codes to current organisations.

The lookups grow with the number of units, so they have no broadcast hint: Spark broadcasts them
below its auto-broadcast threshold and shuffles them above it. Either way, the other side is
already pivoted and has only a few rows per code and date. Skew from codes with many mappings is
handled by adaptive query execution in inner joins, and by salting in left joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, UNIT_COLUMNS
from ratechart.functions.codes import normalize_code
from ratechart.operators.joins import join_salted
from ratechart.operators.spreading import estimate_task_count
from ratechart.spec import DEFAULT_SPEC, ChartSpec, Match


def current_versions(hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Return unit versions with no end date. Versions that end in the future are excluded."""
    return hierarchy.filter(
        F.col("effective_to").isNull() & (F.col("org_kind") == spec.unit_kind)
    )


def current_units(hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC) -> DataFrame:
    """Return current units with their boards and regions, keeping conflicting rows for a code."""
    return current_versions(hierarchy, spec).select(*UNIT_COLUMNS).distinct()


def crosswalk_links(crosswalk: DataFrame, match: Match = "fold") -> DataFrame:
    """Deduplicate the crosswalk by source_key and current_code, with the row count in copies.

    Each duplicate counts in full. Storing the count avoids join fan-out from repeated mappings.
    """
    return (
        crosswalk.filter(F.col("source_code").isNotNull())
        .groupBy(
            normalize_code("source_code", match).alias("source_key"), "current_code"
        )
        .agg(F.count("*").alias("copies"))
    )


def unit_lookup(
    crosswalk: DataFrame, hierarchy: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Left join crosswalk mappings to current units, with null unit columns where unmatched.

    Joining the two lookups first means the reports need one join instead of two.
    """
    mappings = crosswalk_links(crosswalk, spec.match)
    mappings = mappings.withColumn("_unit", normalize_code("current_code", spec.match))
    units = current_units(hierarchy, spec).withColumn(
        "_unit", normalize_code("leaf_code", spec.match)
    )
    return join_salted(mappings, units, ["_unit"], "left").drop("_unit")


def restate(
    reports: DataFrame,
    lookup: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join each unit report to every mapping from its org_code.

    Mappings are unweighted, so each successor of a split code receives its full values. There is
    no fallback: an unchanged code needs an identity mapping. Reports of other types never match,
    even if they share a code with a unit.

    Args:
        lookup: The result of `crosswalk_links` or `unit_lookup`.
        how: "left" keeps each unmatched report once, with null codes; "inner" drops it.
        tasks: For a left join, the `estimate_task_count` of the source feeds. Pass it if the
            reports have since been materialized.
    """
    key = normalize_code("org_code", spec.match)
    is_unit = F.col("org_type").isin(*spec.unit_types)
    if how == "inner":
        joined = (
            reports.filter(is_unit)
            .withColumn("source_key", key)
            .join(lookup, "source_key")
        )
        return joined.drop("source_key")

    # Prefix the join key with the reporter type. A separate column would be constant in the lookup,
    # so Spark would drop it from the join keys and undo the repartitioning with a second shuffle.
    key_prefix = F.when(is_unit, "unit:").otherwise("other:")
    reports = reports.withColumn("source_key", F.concat(key_prefix, key))
    lookup = lookup.withColumn("source_key", F.concat(F.lit("unit:"), "source_key"))
    # The join adds name columns, and the same task then aggregates the reports at several levels,
    # which takes many times the memory that their shuffle size suggests.
    joined = join_salted(
        reports,
        lookup,
        ["source_key"],
        how,
        tasks=tasks or estimate_task_count(reports),
    )
    return joined.fillna(1, ["copies"]).drop("source_key")


def scale_by_copies(
    restated: DataFrame, value_cols: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Multiply restated values by their mapping's copies count, ready for aggregation."""
    scaled = {name: F.col(name) * F.col("copies") for name in value_cols}
    return restated.withColumns(scaled).drop("copies")
