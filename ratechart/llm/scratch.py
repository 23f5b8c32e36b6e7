"""Temporary tables for the intermediate results of multi-pass operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ratechart.sources.folders import staging_folder
from ratechart.sources.tables import read_table, writer

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared staging folder and reads it back.

    Written tables survive executor loss and give Spark accurate size statistics. Shuffle files are
    cleaned up after each write, so only one pass's shuffle data is on disk at a time. The tables
    are deleted on exit, so the result must be materialized inside the `with` block.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/table_{next(table_ids)}"
        # These tables mostly contain hashes, which do not benefit from dictionary encoding.
        writer(df).option("parquet.enable.dictionary", False).parquet(path)
        return read_table(spark, path, df.schema)

    try:
        with staging_folder(spark) as folder:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
