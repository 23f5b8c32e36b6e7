"""Corrections that upsert or delete individual feed values.

Each cell is resolved by last-write-wins, ordered by issued_at and then correction_id. All results
are therefore independent of arrival order, batch boundaries and redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.columns import CELL_KEY, CELL_SORT_KEY, FEED_COLUMNS, VALUE_TYPE
from ratechart.operators.feeds import all_not_null
from ratechart.operators.spreading import has_hot_code
from ratechart.sources.schemas import CELLS

UPSERT = "UPSERT"
DELETE = "DELETE"


def accepted_corrections(corrections: DataFrame) -> DataFrame:
    """Return deduplicated corrections that have a complete cell key and a known change type."""
    return corrections.filter(_rejection_reason().isNull()).distinct()


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return deduplicated invalid corrections with reason "missing_key" or "unknown_change_type"."""
    return (
        corrections.withColumn("reason", _rejection_reason())
        .filter(all_not_null("reason"))
        .distinct()
    )


def deciding_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest accepted correction for each cell, with the cell's message_count."""
    is_delete = F.col("change_type") == DELETE
    message = F.struct(
        "issued_at",
        "correction_id",
        is_delete.alias("deleted"),
        F.when(~is_delete, F.col("measure_value")).alias("measure_value"),
    )
    return (
        accepted_corrections(corrections)
        .groupBy(*CELL_KEY)
        .agg(F.max(message).alias("last"), F.count("*").alias("message_count"))
        .select(
            *CELL_KEY,
            "last.correction_id",
            "last.issued_at",
            "last.deleted",
            "last.measure_value",
            "message_count",
        )
    )


def cell_values(feed: DataFrame) -> DataFrame:
    """Return the maximum value of each cell with a complete key, before any corrections."""
    return _max_value_per_cell(feed.filter(all_not_null(*CELL_KEY)))


def merge_corrections(values: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to `cell_values`. origin is "feed", "updated" or "inserted"."""
    stored = values.select(*CELL_KEY, F.struct("measure_value").alias("stored"))
    is_uncorrected = F.col("deleted").isNull()
    value = F.when(is_uncorrected, F.col("stored.measure_value")).otherwise(
        F.col("measure_value")
    )
    origin = F.when(is_uncorrected, "feed").when(F.col("stored").isNull(), "inserted")
    return (
        stored.join(deciding_corrections(corrections), list(CELL_SORT_KEY), "full")
        .filter(is_uncorrected | ~F.col("deleted"))
        .select(
            *CELL_KEY,
            value.alias("measure_value"),
            origin.otherwise("updated").alias("origin"),
            "correction_id",
        )
    )


def reported_cells(feed: DataFrame) -> DataFrame:
    """Return each cell's maximum feed value as a cell version with null correction metadata.

    Unlike `cell_values`, this keeps rows with a null key, which no correction can match.
    """
    return _max_value_per_cell(feed).withColumn("deleted", F.lit(False)).to(CELLS)


def feed_cell_versions(feed: DataFrame) -> DataFrame:
    """Return cell versions that aggregate to `reported_cells`, pre-aggregating only hot keys."""
    if feed.schema["measure_value"].dataType != VALUE_TYPE:
        # Aggregate before casting: only a cell's maximum value has to fit the stored type.
        return reported_cells(feed)
    is_hot_key = has_hot_code(feed)
    non_hot_rows = feed.filter(~is_hot_key).select(
        *FEED_COLUMNS, F.lit(False).alias("deleted")
    )
    return reported_cells(feed.filter(is_hot_key)).unionByName(non_hot_rows.to(CELLS))


def correction_cell_versions(corrections: DataFrame) -> DataFrame:
    """Convert each valid correction to a cell version."""
    valid_corrections = corrections.filter(_rejection_reason().isNull())
    return valid_corrections.withColumn("deleted", F.col("change_type") == DELETE).to(
        CELLS
    )


def latest_version_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that select the latest version of a cell.

    Nulls sort first, so any correction takes precedence over a feed value.
    """
    fields = ["issued_at", "correction_id", "deleted", "measure_value"]
    return {name: F.max(F.struct(*fields))[name] for name in fields}


def _max_value_per_cell(feed: DataFrame) -> DataFrame:
    max_value = F.max("measure_value").cast(VALUE_TYPE)
    return feed.groupBy(*CELL_KEY).agg(max_value.alias("measure_value"))


def _rejection_reason() -> Column:
    is_known_type = F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))
    return F.when(~all_not_null(*CELL_KEY), "missing_key").when(
        ~is_known_type, "unknown_change_type"
    )
