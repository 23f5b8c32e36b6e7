"""Plain partitioned Parquet tables, for results where a batch updates only a few partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratechart.functions import ColumnOrName
from ratechart.functions.dates import quarter_of
from ratechart.sources.folders import create_marker_file, glob_paths
from ratechart.sources.tables import (
    empty_table,
    replace_table,
    table_is_complete,
    writer,
)

_SHUFFLE_PARTITIONS_PER_SLICE = 32

# The task ID column added by `repartition_by_code`.
TASK_COLUMN = "_task"


def slice_count(spark: SparkSession, path: str) -> int:
    """Return the number of slices (organisation hash buckets) for the tables at this path.

    The first run derives the count from the session's shuffle partitions, which reflect the data
    volume. It is saved in a marker file next to the tables and reused by all later runs.
    """
    for marker_path in glob_paths(spark, f"{path}_slices=*"):
        return int(marker_path.rpartition("=")[2])
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = max(1, shuffle_partitions // _SHUFFLE_PARTITIONS_PER_SLICE)
    create_marker_file(spark, f"{path}_slices={num_slices}")
    return num_slices


def quarter_slice_partition(
    num_slices: int, code_col: str, time_col: ColumnOrName = "snapshot_date"
) -> Column:
    """Build a partition value from the quarter and the code's hash bucket, e.g. "20203-5".

    New rows land in a single quarter, and a late row affects only one slice.
    """
    return F.concat_ws(
        "-", quarter_of(time_col), F.pmod(F.xxhash64(code_col), F.lit(num_slices))
    )


def code_partition(num_partitions: int, code_col: str) -> Column:
    """Build a hash partition value, e.g. "5", so that all rows of a code share a partition."""
    # Unlike a cast, concat_ws is non-nullable, which the writer needs to preserve the sort order.
    return F.concat_ws("", F.pmod(F.xxhash64(code_col), F.lit(num_partitions)))


def repartition_by_code(
    rows: DataFrame, num_partitions: int, code_col: str, tasks: int
) -> DataFrame:
    """Repartition by code into at least `tasks` tasks, each within a single `code_partition`.

    Writes, and aggregations or windows whose keys include TASK_COLUMN, need no further shuffle.
    """
    tasks = num_partitions * max(1, ceil(tasks / num_partitions))
    with_task_id = rows.withColumn(
        TASK_COLUMN, F.pmod(F.xxhash64(code_col), F.lit(tasks)).cast("int")
    )
    return with_task_id.repartitionById(tasks, TASK_COLUMN)


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table with one part=<name> directory per partition. `partitions=None` selects them all.

    Attributes:
        schema: The table schema, excluding the partition column.
        part: The string expression that computes a row's partition value.
        is_dealt: Whether each input task already holds one partition, so writes skip rebalancing.
        order: The columns to sort each file by, for better compression.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column
    is_dealt: bool = False
    order: Sequence[str] = ()

    def is_complete(self) -> bool:
        """Return whether a full write of the table has completed."""
        return table_is_complete(self.spark, self.path)

    def parts(self) -> set[str]:
        """Return the partition values that have a directory."""
        return set(self._paths_by_part())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        selected = (
            self.parts()
            if partitions is None
            else self.parts().intersection(partitions)
        )
        if not selected:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder, sorted(selected)))

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others in `partitions`.

        When `partitions` is given, they are swapped only after all rows are written, so `rows` may
        be read from the partitions being replaced.
        """
        if partitions is None:
            self.writer(rows, "static").parquet(self.path)
            return
        files_before = self._paths_by_part("/part-*")
        self.writer(rows, "dynamic").parquet(self.path)
        files_after = self._paths_by_part("/part-*")
        for partition in files_before.keys() & partitions:
            if files_after[partition] == files_before[partition]:
                replace_table(
                    empty_table(self.spark, self.schema), self._folder(partition)
                )

    def writer(
        self, rows: DataFrame, overwrite_mode: str, *parent_cols: str
    ) -> DataFrameWriter:
        """Return a partitioned writer in overwrite mode.

        Args:
            overwrite_mode: "dynamic" replaces only the partitions in `rows`; "static" replaces all.
            parent_cols: Additional partition columns, above `part` in the directory layout.
        """
        output_df = rows.withColumn("part", self.part)
        if not self.is_dealt:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", "part")
        if self.order:
            output_df = output_df.sortWithinPartitions(
                *parent_cols, "part", *self.order
            )
        df_writer = (
            writer(output_df)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        return df_writer.partitionBy(*parent_cols, "part")

    def _folder(self, partition: str) -> str:
        return f"{self.path}/part={partition}"

    def _paths_by_part(self, pattern: str = "") -> dict[str, set[str]]:
        """Return the paths matching a glob pattern, grouped by partition."""
        paths: dict[str, set[str]] = {}
        for path in glob_paths(self.spark, f"{self.path}/part=*{pattern}"):
            paths.setdefault(path.rpartition("/part=")[2].partition("/")[0], set()).add(
                path
            )
        return paths
