"""Partition sizing and skew detection to keep per-task memory independent of input size.

Adaptive query execution sizes tasks by compressed bytes. That is far too coarse when rows are about
to be widened, or to enter a hash aggregation in which almost every key is distinct.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.sources.folders import total_file_bytes

# Slightly under a million feed rows when stored as Parquet.
_STORED_BYTES_PER_TASK = 8 * 2**20

_BUSY_ROWS = 50_000
_MAX_HOT_CODES = 1000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed from the total size of the DataFrame's input files."""
    return ceil(
        total_file_bytes(df.sparkSession, df.inputFiles()) / _STORED_BYTES_PER_TASK
    )


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into at least `tasks` partitions, unless one per core is enough."""
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    # Below the session's shuffle partition count, a join would reshuffle and then coalesce.
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, min_partitions), *keys)


def has_hot_code(df: DataFrame, max_rows: int | None = None) -> Column:
    """Return a predicate for whether org_code is a hot key, with too many rows for a single task.

    Only the 1,000 most frequent codes can be hot, which bounds the data collected to the driver.
    Any other code accounts for less than 0.1% of the rows.
    """
    counts = (
        df.groupBy("org_code").count().filter(F.col("count") > (max_rows or _BUSY_ROWS))
    )
    top_counts = (
        counts.orderBy(F.desc("count"), "org_code").limit(_MAX_HOT_CODES).collect()
    )
    hot_codes = [code for code, _ in top_counts if code is not None]
    code = F.col("org_code")
    return F.when(code.isNull(), len(hot_codes) < len(top_counts)).otherwise(
        code.isin(hot_codes)
    )
