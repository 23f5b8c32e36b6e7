"""Helpers for reading and writing tables, and for materializing reused intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratechart.sources.folders import glob_paths, shared_folder
from ratechart.spec import OnInvalid


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this library, dropping partition columns that are not in `schema`."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike passing an empty list, this starts no Python workers."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a _SUCCESS marker, even if the cluster has disabled markers."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def table_is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to this path has completed."""
    return bool(glob_paths(spark, f"{path}/_SUCCESS"))


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new table and read it back. Fail if the table already exists."""
    writer(rows).mode("errorifexists").parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows, overwriting any existing table, and read them back."""
    writer(rows).mode("overwrite").parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def publish_table(rows: DataFrame, path: str, on_invalid: OnInvalid) -> DataFrame:
    """Overwrite a table with rows that may raise arithmetic errors; see `materialize_if_strict`."""
    return replace_table(materialize_if_strict(rows, on_invalid), path)


def materialize_if_strict(rows: DataFrame, on_invalid: OnInvalid) -> DataFrame:
    """Materialize the rows in "error" mode, so that they fail before any table is overwritten."""
    return materialize(rows) if on_invalid == "error" else rows


def get_or_create_table(rows: DataFrame, path: str) -> DataFrame:
    """Return the table at `path`, writing the rows only if no complete table exists yet."""
    spark = rows.sparkSession
    if table_is_complete(spark, path):
        return read_table(spark, path, rows.schema)
    return replace_table(rows, path)


def append_to_table(rows: DataFrame, path: str) -> DataFrame:
    """Append the rows by column position, without deduplicating, and return the full table."""
    schema = rows.sparkSession.read.parquet(path).schema
    writer(rows.toDF(*schema.names).to(schema)).mode("append").parquet(path)
    return read_table(rows.sparkSession, path, schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to the shared directory, truncating their lineage.

    The checkpoint survives executor loss. Spark removes it once it is unreferenced, provided that
    spark.cleaner.referenceTracking.cleanCheckpoints is enabled.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
