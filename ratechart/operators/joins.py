"""Join helpers shared by the operators. Each documents why it is safe to use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratechart.operators.spreading import spread

_MAX_SALTED_KEYS = 1000

# More salt buckets than this would not increase parallelism.
_MAX_SALT_BUCKETS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    Only the left side's key columns are kept, so `how` must be "inner" or a left join type.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_splittable(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, preserving skew join optimisation.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which an aggregate already partitioned by the join keys does not. A null-safe
    comparison partitions by different expressions, forcing that shuffle. Null keys still never
    match.
    """
    return join_null_safe(rows, summary.dropna(subset=list(keys)), keys, how)


def join_per_date(rows: DataFrame, per_date: DataFrame) -> DataFrame:
    """Inner join to a table with one row per snapshot_date, dropping unmatched dates.

    That table has at most one row per day regardless of data volume, so it is safe to broadcast.
    This avoids shuffling all rows for a date into one task.
    """
    return rows.join(F.broadcast(per_date), "snapshot_date")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    rows_per_part: int = 1000,
    tasks: int = 0,
) -> DataFrame:
    """Join `left`, which has few rows per key, to a skewed `right` by salting the hot keys.

    Each hot key is split into salt buckets in proportion to its row count, and its `left` rows are
    replicated to every bucket. Only the 1,000 largest keys are salted, which bounds the broadcast
    table of bucket counts. Any other key holds under 0.1% of the rows and is joined unsalted.
    Duplicate rows in `right` hash to the same bucket, so aggregate or number them first.

    Args:
        how: "inner", or "left" to keep unmatched rows of `left`. AQE cannot split the right side
            of a left join by itself.
        sizes: Precomputed row_count for each key in `right`, if available.
        tasks: Number of tasks for the join. By default, Spark decides.
    """
    if sizes is None:
        sizes = right.groupBy(*keys).agg(F.count("*").alias("row_count"))
    required_buckets = F.ceil(F.col("row_count") / rows_per_part)
    hot_keys = F.broadcast(
        sizes.filter(required_buckets > 1)
        .orderBy(F.desc("row_count"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(
            *keys, F.least(required_buckets, F.lit(_MAX_SALT_BUCKETS)).alias("_parts")
        )
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    replicated_left = left.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_right = right.join(hot_keys, list(keys), "left").select(
        *right.columns,
        F.pmod(F.xxhash64(*right.columns), num_buckets).alias("_salt"),
        F.lit(True).alias("_matched"),
    )
    # Hot keys always have matches, so a replica in an empty bucket is not an unmatched row.
    joined = spread(replicated_left, tasks, *keys, "_salt").join(
        salted_right, [*keys, "_salt"], how
    )
    joined = joined.filter(F.col("_parts").isNull() | F.col("_matched"))
    return joined.drop("_parts", "_salt", "_matched")


def join_to_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Join raw rows to their summary, using a broadcast join if it is small or else a salted join.

    Salting cannot separate identical rows, so the salted join deduplicates `rows` first. Use this
    only where duplicates do not matter.

    Args:
        summary: At most one row per key, with that key's row_count in `rows`. It is read more than
            once, so it should be materialized.
    """
    if _estimate_size_in_bytes(summary) <= broadcast_bytes:
        return rows.join(F.broadcast(summary), list(keys))
    return join_salted(summary, rows.distinct(), keys, sizes=summary)


def join_next_event(
    rows: DataFrame, events: DataFrame, key: str, date_col: str, name: str
) -> DataFrame:
    """Add column `name` with the key's first event date strictly after the row's date, or null.

    This as-of join unions both sides and sorts once, without pairing rows with events. Both sides
    must be unique by key and date, which bounds each window partition by the number of dates.
    """
    timeline = rows.unionByName(
        events.select(key, date_col, F.col(date_col).alias("_event")),
        allowMissingColumns=True,
    )
    # Dates descend and rows sort before same-day events, which excludes those from the frame.
    later_events_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(date_col), F.asc_nulls_first("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(name, F.min("_event").over(later_events_window))
        .filter(F.col("_event").isNull())
        .drop("_event")
    )


def replicate_rows(rows: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Replicate each row `count_col` times, replacing that column with a 1-based copy index.

    Large counts are split into chunks, which are repartitioned before they are exploded.
    """
    chunk_start = F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(chunk)))
    chunk_end = F.least(F.col("_first") + (chunk - 1), F.col(count_col))
    return (
        rows.withColumn("_first", chunk_start)
        .repartition(*rows.columns, "_first")
        .withColumn(count_col, F.explode(F.sequence("_first", chunk_end)))
        .drop("_first")
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with no nested columns."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return (
        rows.agg(F.sum(sum(string_sizes, F.lit(16 * len(rows.columns))))).first()[0]
        or 0
    )
