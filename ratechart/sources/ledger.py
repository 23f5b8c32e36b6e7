"""An incrementally aggregated log of batches, from which downstream tables are derived.

Batch 0, usually the full historical load, has its own table. Later batches use binary-counter
compaction: batch 4 is compacted with batches 1 to 3, and batch 6 with batch 5. Rewrites per entry
and tables per read therefore grow logarithmically with the batch count. No write overwrites its
own input, and a batch is committed only once its marker file exists, so a failure loses no data.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.operators.feeds import union_by_name
from ratechart.sources.folders import create_marker_file, glob_paths
from ratechart.sources.partitioned import TASK_COLUMN, PartitionedTable
from ratechart.sources.tables import empty_table


class Ledger:
    """A log of entries that are aggregated as batches are appended.

    Args:
        entries: Any DataFrame with the entry schema. Its rows are not read.
        part: The expression that assigns an entry to a table partition.
        aggregations: The aggregate expression for each measure column. Entries are grouped by all
            other columns, so without aggregations they are only deduplicated.
        partitioner: Repartitions entries like `repartition_by_code`. Aggregation, downstream
            transforms and the write then share one shuffle, but each code's entries must fit in
            a single task.
        order: The sort columns for stored entries.
    """

    def __init__(
        self,
        path: str,
        entries: DataFrame,
        part: Column,
        aggregations: Mapping[str, Column] | None = None,
        partitioner: Callable[[DataFrame], DataFrame] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.spark, self.part = entries.sparkSession, part
        self._deal = partitioner
        self.is_dealt = partitioner is not None
        self._totals = dict(aggregations or {})
        self._grain = [name for name in entries.columns if name not in self._totals]
        schema = self._compact(entries.withColumn("batch", F.lit(0))).schema
        self._root = PartitionedTable(
            self.spark, path, schema, part, self.is_dealt, order
        )

    def combine(
        self, entries: DataFrame, *extra_keys: str, **extra_aggs: Column
    ) -> DataFrame:
        """Aggregate or deduplicate entries by the ledger's grain plus any `extra_keys`."""
        aggs = [expr.alias(name) for name, expr in (self._totals | extra_aggs).items()]
        keys = [*self._grain, *extra_keys]
        if self._deal:
            entries = self._deal(entries)
            keys = [*keys, TASK_COLUMN]
        return (
            entries.groupBy(*keys).agg(*aggs)
            if aggs
            else entries.select(*keys).distinct()
        )

    def restart(
        self, entries: DataFrame, name: int | None = None, as_given: bool = False
    ) -> None:
        """Overwrite the entire ledger, writing the entries as batch 0.

        Args:
            as_given: Skip aggregation to avoid a shuffle. `read` then returns any duplicate
                entries until the next batch is appended.
        """
        batch_df = entries.withColumn("batch", F.lit(0))
        batch_df = (batch_df if as_given else self._compact(batch_df)).withColumn(
            "span", F.lit(0)
        )
        self._root.writer(batch_df, "static", "span").parquet(self._root.path)
        create_marker_file(self.spark, f"{self._table(0).path}/_batch=0={name}")

    def post(self, entries: DataFrame, name: int | None = None) -> None:
        """Append the entries as the next batch, unless the last batch had the same name."""
        last_id, last_name = self._last_mark()
        if name is not None and str(name) == last_name:
            return
        if last_id < 0:
            self.restart(entries, name)
            return
        batch_id = last_id + 1
        dfs_to_compact = (
            self._table(i).read()
            for i in set(_covering_batches(last_id)) - set(_covering_batches(batch_id))
        )
        table = self._table(batch_id)
        batch_df = entries.drop(TASK_COLUMN).withColumn("batch", F.lit(batch_id))
        table.replace(self._compact(union_by_name(batch_df, *dfs_to_compact)))
        create_marker_file(self.spark, f"{table.path}/_batch={batch_id}={name}")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._last_mark()[0]

    def entries(
        self, partitions: Collection[str] | None = None, until: int | None = None
    ) -> DataFrame:
        """Return unmerged entries up to `until`: the last batch (default) or the one before it."""
        batch_ids = _covering_batches(self.last_batch() if until is None else until)
        dfs = [self._table(batch_id).read(partitions) for batch_id in batch_ids]
        return union_by_name(*dfs or [empty_table(self.spark, self._root.schema)]).drop(
            "batch"
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the aggregated entries in the given partitions, or in all of them by default.

        The result includes `TASK_COLUMN` if the ledger has a partitioner.
        """
        entries = self.entries(partitions)
        if self.last_batch() > 0:
            return self.combine(entries)
        return self._deal(entries) if self._deal else entries

    def latest(self) -> tuple[DataFrame, set[str]]:
        """Return the entries inserted or updated by the last batch, and their partitions."""
        last_id = self.last_batch()
        table = self._table(last_id)
        entries = table.read().filter(F.col("batch") == last_id).drop("batch")
        if _span(last_id) <= 1:
            return entries, table.parts()
        return entries, {
            partition for (partition,) in entries.select(self.part).distinct().collect()
        }

    def settle(self) -> None:
        """Mark all batches as processed, meaning that downstream tables are up to date."""
        for batch_id in reversed(_covering_batches(self.last_batch())):
            create_marker_file(self.spark, f"{self._table(batch_id).path}/_settled")

    def is_settled(self) -> bool:
        """Return True if no batch has been appended since the last `settle`."""
        last_id = self.last_batch()
        return last_id < 0 or self._is_settled(last_id)

    def unsettled_parts(self) -> set[str] | None:
        """Return partitions that may have changed since `settle`, or None if it never ran."""
        partitions: set[str] = set()
        for batch_id in _covering_batches(self.last_batch()):
            if self._is_settled(batch_id):
                return partitions
            partitions |= self._table(batch_id).parts()
        return None

    def _is_settled(self, batch_id: int) -> bool:
        return bool(glob_paths(self.spark, f"{self._table(batch_id).path}/_settled"))

    def _last_mark(self) -> tuple[int, str]:
        marker_paths = glob_paths(self.spark, f"{self._root.path}/span=*/_batch=*")
        parsed_markers = (path.rsplit("=", 2)[1:] for path in marker_paths)
        return max(
            ((int(batch_id), name) for batch_id, name in parsed_markers),
            default=(-1, ""),
        )

    def _compact(self, entries: DataFrame) -> DataFrame:
        return self.combine(entries, batch=F.max("batch")).drop(TASK_COLUMN)

    def _table(self, batch_id: int) -> PartitionedTable:
        return replace(self._root, path=f"{self._root.path}/span={_span(batch_id)}")


def _span(batch_id: int) -> int:
    """Return how many batches are compacted into this batch's table: its ID's lowest set bit."""
    return batch_id & -batch_id


def _covering_batches(last_id: int) -> list[int]:
    """Return the batch IDs, newest first, whose tables together cover batches 0 to `last_id`."""
    batch_ids = []
    while last_id >= 0:
        batch_ids.append(last_id)
        last_id -= max(_span(last_id), 1)
    return batch_ids
